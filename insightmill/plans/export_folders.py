"""Read and write raw export trees: one folder per insight, containing gzipped JSON Lines files.

    root/scores/part-1.gz                                   the current export, keyed as set in its config
    root/scores/at=1741000000000000&key=account/part-1.gz   one of several exports, labelled with timestamp and key

Timestamps are microseconds since the Unix epoch. Names may be percent-encoded, and a trailing `%` is ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
    when,
)

from insightmill.functions.times import utc_now
from insightmill.operators.execution import sized
from insightmill.operators.joins import join_many_to_one
from insightmill.plans import definitions
from insightmill.plans.export_lines import EXPORT_ID_COLUMNS
from insightmill.plans.item_store import ItemStore
from insightmill.sources.folders import list_tree, write_files
from insightmill.sources.json_lines import is_export_file

LOADED = "loaded"
DAMAGED = "damaged"
EMPTY = "empty"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_EXPORT_PATH_PATTERN = r"(?s)\A([^/]+)/(?:at=(-?\d{1,18})&key=([^/]+)/)?(.*)"


def encode_path_segment(text: Column) -> Column:
    """Percent-encode text as a single path segment that is never empty, a glob pattern or a hidden file name."""
    # URL encoding escapes every slash, so slashes are safe to use as start and end sentinels.
    segment = concat(lit("/"), url_encode(text), lit("/"))
    for substring, replacement in (
        ("+", "%20"),
        ("*", "%2A"),
        ("/_", "%5F"),
        ("/.", "%2E"),
        ("//", "%"),
        ("/", ""),
    ):
        segment = replace(segment, lit(substring), lit(replacement))
    return segment


def name_from_path(name: Column) -> Column:
    """Decode a percent-encoded name, preserving plus signs. A name with a malformed escape is returned unchanged."""
    normalized = replace(regexp_replace(name, r"%+(\.gz)?\z", ""), lit("+"), lit("%2B"))
    return coalesce(try_url_decode(normalized), name)


def write_export_folders(lines: DataFrame, root: str, *, labelled: bool = False) -> str:
    """Write export lines to a new folder, one gzip file per `input_file`, and return `root`.

    Redelivered lines are deduplicated. With `labelled`, each file is written to a subfolder named after
    its export timestamp and the minimum `key_name` of its lines.
    """
    file_key = [*EXPORT_ID_COLUMNS, "input_file"]
    epoch_micros = expr("unix_micros(timestamp(string(exported_at) || 'Z'))")
    label = (
        [
            format_string(
                "at=%d&key=%s", epoch_micros, encode_path_segment(F.min("key_name"))
            )
        ]
        if labelled
        else []
    )
    name = concat(
        encode_path_segment(col("input_file")),
        expr("IF(endswith(input_file, '.gz'), '', '%.gz')"),
    )
    path = concat_ws("/", encode_path_segment(col("insight_name")), *label, name).alias(
        "file_path"
    )
    paths = lines.select(*file_key, "key_name").distinct().groupBy(file_key).agg(path)
    lines_with_paths = join_many_to_one(lines, sized(paths), file_key)
    chunks = lines_with_paths.selectExpr(
        "file_path", "line_no AS place", r"line_text || '\n' AS content"
    )
    return write_files(chunks, root, "gzip")


def get_configured_keys(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, key_name, refusal)` for each config in a definitions folder, including parked ones.

    `refusal` is the rejection reason: 'bad_config', 'not_keyed', 'no_key', or null for a valid keyed insight.
    """
    return definitions.with_settings(
        definitions.parse_config_files(listing), "storage", "insight_key"
    ).selectExpr(
        "insight_name",
        "insight_key AS key_name",
        f"""CASE WHEN config IS NULL THEN 'bad_config'
                 WHEN storage <> '{definitions.KEYED_STORAGE}' THEN 'not_keyed'
                 WHEN insight_key IS NULL THEN 'no_key' END AS refusal""",
    )


def load_export_folders(
    store: ItemStore,
    root: str,
    keys: DataFrame | None = None,
    file_name: Callable[[Column], Column] = name_from_path,
) -> DataFrame:
    """Load every insight's files under `root` and return `(insight_name, outcome, file_count, damage)`.

    Unlabelled files replace their insight's items as of the current time, using the `key_name` looked up in `keys`
    by `insight_name` (see `get_configured_keys`). `file_name` maps a path within an export to its `input_file`.

    `damage` lists `(input_file, error)` for each unreadable file. The outcome is 'damaged' if any of them belongs to
    the export being loaded, 'empty' for a folder with no files, and the `refusal` or 'no_config' for a folder with
    no key. These insights keep their existing items and do not block the others. Files directly under `root` are
    reported as 'no_folder'.
    """
    tree = list_tree(store.workspace.spark, root)
    keys = (
        store.workspace.no_rows("insight_name string, key_name string")
        if keys is None
        else keys
    )
    entries = sized(_parse_export_paths(tree.entries, keys, file_name))
    read_errors = store.load_files(
        tree, entries.where("refusal IS NULL AND (is_export OR error IS NOT NULL)")
    )

    results = entries.rows.select("insight_name", "is_export", "refusal").unionByName(
        read_errors, allowMissingColumns=True
    )
    outcome = f"""CASE WHEN bool_or(wanted) THEN '{DAMAGED}'
                       WHEN bool_or(is_export AND refusal IS NULL) THEN '{LOADED}'
                       WHEN bool_or(is_export) THEN min(refusal) ELSE '{EMPTY}' END AS outcome"""
    error_list = "sort_array(collect_list(struct(input_file, error)) FILTER (WHERE error IS NOT NULL)) AS damage"
    return results.groupBy("insight_name").agg(
        *map(expr, (outcome, "count_if(is_export) AS file_count", error_list))
    )


def _parse_export_paths(
    entries: DataFrame, keys: DataFrame, file_name: Callable[[Column], Column]
) -> DataFrame:
    """Parse export metadata from each file and folder path, setting `refusal` for entries that cannot be loaded."""
    folder, epoch_micros, key, name = (
        regexp_extract("file_path", _EXPORT_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    parsed = entries.select(
        "file_path",
        "error",
        is_export_file().alias("is_export"),
        when(folder != "", name_from_path(folder)).alias("insight_name"),
        file_name(name).alias("input_file"),
        epoch_micros.try_cast("bigint").alias("time"),
        when(key != "", name_from_path(key)).alias("key"),
    )
    refusal_expr = (
        "refusal" if "refusal" in keys.columns else "CAST(NULL AS string) AS refusal"
    )
    return parsed.join(
        keys.selectExpr("insight_name", "key_name", refusal_expr),
        "insight_name",
        "left",
    ).selectExpr(
        "* EXCEPT (time, key, key_name, refusal)",
        f"coalesce(timestampadd(MICROSECOND, time, {_EPOCH}), TIMESTAMP_NTZ '{utc_now()}') AS exported_at",
        "coalesce(key, key_name) AS key_name",
        """CASE WHEN insight_name IS NULL THEN 'no_folder'
                WHEN key IS NULL THEN coalesce(refusal, IF(key_name IS NULL, 'no_config', NULL)) END AS refusal""",
    )
