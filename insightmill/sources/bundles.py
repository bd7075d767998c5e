"""Read directories of small files as `(file_path, file_bytes)` rows and pivot them to one row per subdirectory."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, expr, lit, replace, when

from insightmill.sources import files
from insightmill.sources.folders import list_tree
from insightmill.sources.task_files import FILE


def scan_files(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """Read the files under `root`, including hidden and empty ones, optionally filtered on the relative `file_path`.

    Listing and reading both run on the executors, and file contents are never shuffled.
    """
    tree = list_tree(spark, root)
    paths = tree.complete_entries().where(col("kind") == FILE).select("file_path")
    return tree.read_files(paths if path_filter is None else paths.where(path_filter))


def folder_name() -> Column:
    """Return the first segment of `file_path`, or null for a top-level file."""
    return expr(
        "IF(contains(file_path, '/'), substring_index(file_path, '/', 1), NULL)"
    )


def is_part(pattern: str) -> Column:
    """Check whether `file_path` is `pattern` directly in a top-level directory. `{name}` is that directory's name."""
    expected_path = replace(lit("{name}/" + pattern), lit("{name}"), folder_name())
    return col("file_path") == expected_path


def group_into_bundles(
    files_df: DataFrame, parts: Mapping[str, str], name: str = "name"
) -> DataFrame:
    """Return one row per top-level directory with the bytes of each part, or null if the file is missing.

    `parts` maps column names to file name patterns accepted by `is_part`. Other files are ignored.
    """
    content_columns = [
        F.max(when(is_part(pattern), col("file_bytes"))).alias(c)
        for c, pattern in parts.items()
    ]
    return (
        files_df.where("contains(file_path, '/')")
        .groupBy(folder_name().alias(name))
        .agg(*content_columns)
    )


def scan_bundles(
    spark: SparkSession, root: str, parts: Mapping[str, str], name: str = "name"
) -> DataFrame:
    """Return one row per directory under `root` that has all `parts`, even if empty. Other files are not opened."""
    path_filter = array_contains(array(*map(is_part, parts.values())), True)
    return group_into_bundles(
        scan_files(spark, root, path_filter), parts, name
    ).dropna()


def write_release(files_df: DataFrame, root: str) -> str:
    """Write a release (a small, manually maintained set of files) to a new directory and return `root`."""

    def write_file(row: Row) -> None:
        if {"", ".", ".."} & set(row.file_path.split("/")):
            raise ValueError(f"{row.file_path!r} is not a plain relative path")
        files.write_new(
            files_df.sparkSession, f"{root}/{row.file_path}", bytes(row.file_bytes)
        )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                write_file, files_df.select("file_path", "file_bytes").toLocalIterator()
            )
        )
    return root
