"""Keyed storage for an insight: export its rows as JSON and load them into the workspace's item store."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when
from pyspark.sql.types import StringType, StructField, StructType

from insightmill.functions.text import quoted, sql_string_literal
from insightmill.operators.conversions import as_text, find_column, sort_key
from insightmill.operators.execution import (
    run_concurrently,
    sized,
    staged,
    with_column_evaluated_once,
)
from insightmill.operators.keyed import latest_per_key, smallest_per_key
from insightmill.operators.records import validate_json, validate_key, split_by_reason
from insightmill.operators.sizing import bucket_count
from insightmill.plans.item_store import ItemStore
from insightmill.sources.groups import ADDRESS
from insightmill.sources.json_lines import (
    export_layout,
    parse_record_sql,
    scan_json_lines,
)
from insightmill.sources.workspace import Change, Workspace

# Suffixes appended to an insight's name to name its derived tables and views.
EXPORT_SUFFIX = "_json"
KEYED_SUFFIX = "__keyed"
REJECTS_SUFFIX = "__rejects"
VIEW_SUFFIX = "__view"


class LoadCounts(NamedTuple):
    """The number of items stored and lines rejected by a load."""

    items: int
    rejected: int


class CorruptExportError(OSError):
    """Raised when export files are unreadable. Nothing is loaded; `files` is a materialized `(input_file, error)` table."""

    def __init__(self, files: DataFrame, count: int) -> None:
        first = files.orderBy("input_file").first()
        super().__init__(
            f"{count} of the files cannot be read, the first being {first.input_file}: {first.error}"
        )
        self.files = files


def export_json_buckets(
    change: Change,
    df: DataFrame,
    name: str,
    key: str,
    num_buckets: int | None = None,
    *,
    split_buckets: bool = True,
) -> int:
    """Overwrite `<name>_json` with gzipped JSON Lines, hash-bucketed by key, and return the bucket count.

    If `num_buckets` is not given, it is derived from the row count. Each bucket is written as one file,
    except that a bucket with a hot key is split across tasks and files. Pass `split_buckets=False`
    for readers that require exactly one file per bucket.
    """
    num_buckets = num_buckets or bucket_count(df.count())
    change.write(
        name + EXPORT_SUFFIX, df, export_layout(key, num_buckets, split_buckets)
    )
    return num_buckets


def load_keyed_table(
    change: Change, path: str, name: str, key: str, schema: StructType, **options: Any
) -> LoadCounts:
    """Load all gzip files under `path` with `load_lines`. Raise `CorruptExportError` if any file is corrupt."""
    lines_df = scan_json_lines(change.workspace.spark, path, keep_errors=True)
    return load_lines(change, lines_df, name, key, schema, **options)


def load_lines(
    change: Change,
    lines_df: DataFrame,
    name: str,
    key: str,
    schema: StructType,
    *,
    order: Sequence[str] = (),
    numeric_keys: bool = False,
) -> LoadCounts:
    """Overwrite the insight's items with the records in `lines_df`, deduplicated by key. Each line is read once.

    The view `<name>__keyed` exposes the items in `schema`, with the key as a string. `numeric_keys` also
    accepts keys that are not JSON strings, formatted according to the key column's type. Deduplication keeps
    the whole record that is greatest by the `order` columns, or the smallest record by default, so the result
    does not depend on how the files were split. Invalid lines overwrite `<name>__rejects`, with their reasons.
    """
    workspace = change.workspace
    key_field = get_key_field(schema, key)
    validated_df = validate_key(
        validate_json(lines_df), key_field.name, numeric_keys=numeric_keys
    )
    validated_df = with_column_evaluated_once(
        validated_df, "record", expr(parse_record_sql("line_text", schema))
    )
    if numeric_keys and not isinstance(key_field.dataType, StringType):
        validated_df = _with_typed_key(validated_df, key_field)

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            latest_per_key(df, ADDRESS, "place")
            if order
            else smallest_per_key(df, ADDRESS)
        )

    with staged(validated_df, F.count("error").alias("damaged")) as staged_lines:
        if corrupt_count := staged_lines.metrics["damaged"]:
            raise CorruptExportError(
                sized(staged_lines.rows.select("input_file", "error").dropna()).rows,
                corrupt_count,
            )
        valid_df, rejected_df = split_by_reason(staged_lines.rows.drop("error"))
        records_df = valid_df.selectExpr(
            "record.*",
            "struct(item_key, line_text AS item, input_file, line_no) AS _line",
        )
        sort_key_sql = sort_key(
            StructType([schema[field] for field in order or schema.names])
        )
        candidates_df = records_df.selectExpr(f"{sort_key_sql} AS place", "_line.*")
        store = ItemStore(workspace)
        view_sql = f"""SELECT {", ".join(build_typed_column_exprs(schema, key_field))} FROM (
            SELECT item_key, {parse_record_sql("item", schema)} AS record FROM {store.name}
            WHERE insight_name = {sql_string_literal(name)})"""
        change.on_publish(
            lambda: workspace.publish_view(name + KEYED_SUFFIX, view_sql, listed=False)
        )
        counts = run_concurrently(
            workspace.spark,
            lambda: store.replace(change, name, key, candidates_df, deduplicate),
            lambda: change.write(name + REJECTS_SUFFIX, rejected_df),
        )
    return LoadCounts(*counts)


def drop_keyed_tables(workspace: Workspace, name: str) -> None:
    """Drop a keyed insight's rejects table, export and view. Its items must be removed through the item store."""
    for suffix in (REJECTS_SUFFIX, EXPORT_SUFFIX):
        workspace.drop_table(name + suffix)
    workspace.drop_view(name + KEYED_SUFFIX)


def get_key_field(schema: StructType, key: str | None) -> StructField:
    """Return the schema field named by an `insight_key`, matched case-insensitively."""
    if field := find_column(schema, key):
        return field
    raise ValueError(
        f"keyed storage needs an insight_key from the column list, not {key!r}"
    )


def build_typed_column_exprs(schema: StructType, key: StructField) -> list[str]:
    """Return SQL expressions that select an item's columns from its `item_key` and parsed `record`."""
    return [
        f"item_key AS {quoted(name)}" if name == key.name else f"record.{quoted(name)}"
        for name in schema.names
    ]


def _with_typed_key(validated_df: DataFrame, key: StructField) -> DataFrame:
    """Normalize `item_key` when it parses as the key column's type, e.g. `true`, or `1.50` at full decimal scale."""
    is_parseable = expr("reason IS NULL OR reason = 'non_string_key'")
    typed_df = validated_df.withColumn(
        "_typed", when(is_parseable, col("record")[key.name])
    )
    key_text = expr(as_text(StructField("_typed", key.dataType)))
    updates = {
        "item_key": coalesce(key_text, "item_key"),
        "reason": when(isnull("_typed"), col("reason")),
    }
    return typed_df.withColumns(updates).drop("_typed")
