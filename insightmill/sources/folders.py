"""Distributed listing, reading and writing of directory trees whose file names are significant.

File names and contents are never collected to the driver, so a tree may have any number of files.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    expr,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from insightmill.operators.execution import sized
from insightmill.sources import files, task_files
from insightmill.sources.task_files import FILE, UNLISTED

# Opening a file or listing a directory costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**15
_LEAST_BYTES_PER_TASK = 2**20
_MOST_BYTES_PER_TASK = 2**25
# Files below this size are never worth a shuffle, regardless of their share of the tree's total size.
LEAST_SHARED_BYTES = 2**21


@dataclass(frozen=True)
class FileTree:
    """A materialized directory listing. `entries` has `(file_path, kind, size, error)` for each 'file' and 'folder'.

    Paths are relative, and directory paths end in a slash. `error` is set only if a directory could not be listed.
    """

    uri: str
    entries: DataFrame
    file_count: int
    byte_count: int
    error_count: int
    largest_size: int

    def complete_entries(self) -> DataFrame:
        """Return the entries, raising `OSError` rather than silently skipping an unreadable directory."""
        if self.error_count:
            first_error = self.entries.where("error IS NOT NULL").first()
            raise OSError(f"cannot list {first_error.file_path}: {first_error.error}")
        return self.entries

    def read_files(self, paths: DataFrame) -> DataFrame:
        """Add a `file_bytes` column with the contents of the file at each row's `file_path`."""
        schema = paths.selectExpr("*", "CAST(NULL AS binary) AS file_bytes").schema
        return self._dealt(paths).mapInArrow(
            partial(task_files.read_files, self.uri), schema
        )

    def read_lines(self, paths: DataFrame) -> DataFrame:
        """Explode each row into one row per line of its `file_path`, adding `line_no`, `line_text` and a null `error`.

        Each file is streamed by a single task, which numbers its lines from 1. Only LF terminates a line.
        Gzip is detected from the content, and plain text is accepted only for names such as `.json`. If a
        read fails, the lines read so far are followed by a row with `error` set and no text.

        An oversized file's task only decompresses it. Its lines are repartitioned to parallelize downstream work.
        """
        extra_columns = (
            "array(CAST(NULL AS binary)) AS lines",
            "0L AS first_line",
            "'' AS error",
        )
        schema = paths.selectExpr("*", *extra_columns).schema.toNullable()
        lines = self._blocks(paths, schema).selectExpr(
            "*", "posexplode_outer(lines) AS (_at, _line)"
        )
        return lines.selectExpr(
            *paths.columns,
            "first_line + _at AS line_no",
            "string(_line) AS line_text",
            "error",
        )

    def _blocks(self, paths: DataFrame, columns: StructType) -> DataFrame:
        """Read files as blocks of lines. Oversized files exceed twice the bytes per core, so are fewer than the cores."""
        read_fn = partial(task_files.read_lines, self.uri)
        parallelism = _get_parallelism(paths.sparkSession)
        size_threshold = max(LEAST_SHARED_BYTES, 2 * self.byte_count // parallelism)
        if self.largest_size <= size_threshold:
            return self._dealt(paths).mapInArrow(read_fn, columns)
        oversized_lookup = broadcast(
            self.entries.where(col("size") > size_threshold).selectExpr(
                "file_path AS _outsized"
            )
        )
        oversized_paths, regular_paths = (
            paths.join(oversized_lookup, expr("file_path = _outsized"), how)
            for how in ("semi", "anti")
        )
        oversized_blocks = oversized_paths.repartition(
            parallelism, "file_path"
        ).mapInArrow(read_fn, columns)
        repartitioned_blocks = oversized_blocks.repartition(
            max(parallelism, self.byte_count // _MOST_BYTES_PER_TASK),
            "file_path",
            "first_line",
        )
        return (
            self._dealt(regular_paths)
            .mapInArrow(read_fn, columns)
            .union(repartitioned_blocks)
        )

    def _dealt(self, paths: DataFrame) -> DataFrame:
        return _dealt(paths, self.file_count, self.byte_count)


def list_tree(spark: SparkSession, root: str) -> FileTree:
    """Recursively list all entries under `root`. A root that is not a directory is an error, not an empty tree.

    Executors list in rounds. Directories found but not visited in one round are repartitioned for the next.
    """
    uri, listings = _arrow_uri(spark, root), []
    metrics = [count_if(col("kind") == kind).alias(kind) for kind in (FILE, UNLISTED)]
    metrics += expr("coalesce(sum(size), 0) AS size"), expr("count(error) AS errors")
    pending_dirs = spark.range(0, 1, 1, 1).selectExpr("'' AS file_path")
    while not listings or listings[-1].metrics[UNLISTED]:
        schema = "file_path string, kind string, size bigint, error string"
        listing_df = pending_dirs.mapInArrow(
            partial(task_files.list_folders, uri), schema
        )
        listings.append(
            listing := sized(
                listing_df, *metrics, expr("coalesce(max(size), 0) AS largest")
            )
        )
        pending_dirs = _dealt(
            listing.rows.where(col("kind") == UNLISTED), listing.metrics[UNLISTED], 0
        )
    entries = reduce(DataFrame.union, (listing.rows for listing in listings)).where(
        col("kind") != UNLISTED
    )
    totals = (
        sum(listing.metrics[name] for listing in listings)
        for name in (FILE, "size", "errors")
    )
    return FileTree(
        uri, entries, *totals, max(listing.metrics["largest"] for listing in listings)
    )


def is_plain_path(path: Column) -> Column:
    """Check whether a path is a normalized relative file path, with no empty, `.` or `..` segments."""
    return ~path.rlike(r"(\A|/)\.{0,2}(/|\z)")


def write_files(pieces: DataFrame, root: str, compression: str | None = None) -> str:
    """Write deduplicated `(file_path, place, content)` rows to a new directory and return `root`.

    Each file's content is ordered by `place`. A path with a trailing slash only creates that directory.
    """
    spark = pieces.sparkSession
    if files.list_names(spark, root):
        raise FileExistsError(f"{root} is not empty")
    staging_dir = files.allocate_path(
        files.qualified(spark, root).rpartition("/")[0], "_drafts"
    )
    for folder in (root, staging_dir):
        files.make_folder(spark, folder)

    path = col("file_path")
    is_valid = is_plain_path(regexp_replace("file_path", r"/\z", ""))
    validated_path = when(is_valid, path).otherwise(
        raise_error(concat(lit("not a plain relative path: "), path))
    )
    sorted_df = (
        pieces.repartition(_get_parallelism(spark), "file_path")
        .distinct()
        .sortWithinPartitions("file_path", "place")
    )
    contents = sorted_df.select(
        validated_path.alias("path"), col("content").cast("binary")
    )
    write_fn = partial(
        task_files.write_files,
        _arrow_uri(spark, root),
        _arrow_uri(spark, staging_dir),
        compression,
    )
    try:
        contents.mapInArrow(write_fn, "nothing int").write.format("noop").mode(
            "append"
        ).save()
    finally:
        files.discard(spark, staging_dir)
    return root


def _get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI for Arrow, which supports the `s3` scheme but not `s3a` or `s3n`."""
    return quote(re.sub(r"\As3[an]:", "s3:", files.qualified(spark, path)), safe=":/@")


def _dealt(paths: DataFrame, count: int, byte_count: int) -> DataFrame:
    """Repartition paths by the estimated cost of reading them, which the size of the rows does not reflect."""
    cost_bytes = byte_count + count * _FILE_OPEN_COST_BYTES
    parallelism = min(
        paths.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _LEAST_BYTES_PER_TASK,
    )
    num_partitions = min(count, max(parallelism, cost_bytes // _MOST_BYTES_PER_TASK))
    return paths.repartition(num_partitions) if num_partitions > 1 else paths
