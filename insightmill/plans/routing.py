"""Route `get_<insight>` requests to the item store or the insight's table, according to its API entry.

Outcomes, in order of precedence, are 'bad_request', 'unknown_insight', 'wrong_key', 'miss' and 'hit'.
A hit returns the smallest row whose key, as a string, equals the lookup value, with every cell as a string.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, min_by

from insightmill.functions.text import sql_string_literal
from insightmill.operators.conversions import (
    as_text,
    find_column,
    sort_key,
    stringify_rows,
)
from insightmill.operators.execution import Sized, sized, written
from insightmill.operators.joins import fits_broadcast, join_many_to_one
from insightmill.operators.keyed import (
    MAX_LISTED_KEYS,
    filter_by_key,
    lookup_keys,
    build_pushdown_filter,
)
from insightmill.plans.api_entries import KEYED_ROUTE, get_api_entry, list_api_entries
from insightmill.plans.item_store import ItemStore
from insightmill.plans.lookups import (
    LOOKUP_KEY_COLUMNS,
    LookupResult,
    parse_item_records,
    find_item,
    parse_method_target,
    parse_requests,
    join_store_items,
)
from insightmill.sources import files
from insightmill.sources.workspace import Workspace

_TABLES_PER_JOB = 50
_MATCHED_ROWS_DDL = "insight_name string, lookup_value string, cells array<string>"

Aliases = Mapping[str, str] | None


def lookup_routed(
    workspace: Workspace, requests_df: DataFrame, aliases: Aliases = None
) -> DataFrame:
    """Return `(request_id, outcome, route, cells)` for each request. `aliases` maps alternative names to insights.

    Each requested insight is scanned once for all of its requests, with filter pushdown when there are few keys.
    """
    parsed_df = (
        parse_requests(requests_df)
        .select("request_id", "key_name", *LOOKUP_KEY_COLUMNS)
        .distinct()
    )
    if aliases:
        parsed_df = parsed_df.replace(dict(aliases), subset="insight_name")
    api_entries = sized(
        list_api_entries(workspace).select("insight_name", "route", "insight_key")
    )
    rejection_sql = """CASE WHEN insight_name IS NULL OR lookup_value IS NULL THEN 'bad_request'
                      WHEN route IS NULL THEN 'unknown_insight'
                      WHEN NOT key_name <=> insight_key THEN 'wrong_key' END AS refusal"""
    routed_requests = sized(
        lookup_keys(api_entries, parsed_df, "insight_name").selectExpr(
            "*", rejection_sql
        )
    )
    valid_requests = routed_requests.where("refusal IS NULL")

    scratch_dir = files.scratch_path(workspace.spark, "found")
    files.make_folder(workspace.spark, scratch_dir)
    for targets in batched(_collect_targets(valid_requests), _TABLES_PER_JOB):
        reduce(
            DataFrame.union, _lookup_targets(workspace, valid_requests, targets)
        ).write.parquet(scratch_dir, mode="append")
    matches_df = workspace.spark.read.schema(_MATCHED_ROWS_DDL).parquet(scratch_dir)
    return join_many_to_one(
        routed_requests, matches_df, LOOKUP_KEY_COLUMNS, "left"
    ).selectExpr(
        "request_id",
        "coalesce(refusal, IF(cells IS NULL, 'miss', 'hit')) AS outcome",
        "IF(refusal IS NULL, route, NULL) AS route",
        "IF(refusal IS NULL, cells, NULL) AS cells",
    )


def get_routed_item(
    workspace: Workspace, method: str | None, value: Any, aliases: Aliases = None
) -> LookupResult:
    """Look up one value by the insight's key, as `lookup_routed` would. On a hit, the value is a dict of strings."""
    insight = parse_method_target(method)
    if insight is None or not isinstance(value, str):
        return LookupResult("bad_request")
    if (
        matches_df := find_routed_rows(
            workspace, (aliases or {}).get(insight, insight), value
        )
    ) is None:
        return LookupResult("unknown_insight")
    row = stringify_rows(
        matches_df.orderBy(expr(sort_key(matches_df.schema))).limit(1)
    ).first()
    return LookupResult("miss") if row is None else LookupResult("hit", row.asDict())


def find_routed_rows(
    workspace: Workspace, insight: str, value: str
) -> DataFrame | None:
    """Return a built insight's rows whose key, as a string, equals `value`, or None if the insight is unknown."""
    if not (entry := get_api_entry(workspace, insight)):
        return None
    if entry.route == KEYED_ROUTE:
        item_df = find_item(ItemStore(workspace), insight, value)
        return (
            None if item_df is None else parse_item_records(workspace, insight, item_df)
        )
    table_df = workspace.scan_table(insight)
    key_field = find_column(table_df.schema, entry.insight_key)
    return (
        filter_by_key(table_df, key_field.name, value)
        if key_field
        else table_df.where("false")
    )


def _collect_targets(requests: Sized) -> Iterator[Row]:
    """Collect each requested insight's name, route, key and lookup values (`spellings`, null if there are too many)."""
    target_columns = ["insight_name", "route", "insight_key"]
    row_number = F.row_number().over(
        Window.partitionBy(target_columns).orderBy("lookup_value")
    )
    values_df = (
        requests.rows.select(*target_columns, "lookup_value")
        .distinct()
        .withColumn("number", row_number)
    )
    key_literals_sql = f"IF(count(*) <= {MAX_LISTED_KEYS}, collect_list(binary(lookup_value)), NULL) AS spellings"
    return (
        values_df.where(col("number") <= MAX_LISTED_KEYS + 1)
        .groupBy(target_columns)
        .agg(expr(key_literals_sql))
        .toLocalIterator()
    )


def _lookup_targets(
    workspace: Workspace, requests: Sized, targets: Sequence[Row]
) -> Iterator[DataFrame]:
    """Yield each target's `cells` for the requested keys. All keyed targets share a single item store lookup."""
    if keyed_insights := [
        target.insight_name for target in targets if target.route == KEYED_ROUTE
    ]:
        keys_df = (
            requests.rows.where(col("insight_name").isin(keyed_insights))
            .select(*LOOKUP_KEY_COLUMNS)
            .distinct()
        )
        joined_df = join_store_items(ItemStore(workspace), keys_df).selectExpr(
            "insight_name", "lookup_value AS item_key", "item"
        )
        items_df = written(joined_df.dropna().sortWithinPartitions("insight_name"))
    for insight, route, key, key_literals in targets:
        if route == KEYED_ROUTE:
            records_df = parse_item_records(
                workspace, insight, filter_by_key(items_df, "insight_name", insight)
            )
            yield _to_lookup_rows(records_df, insight, key).drop("place")
        else:
            yield _get_smallest_row_per_key(
                workspace.scan_table(insight), requests, insight, key, key_literals
            )


def _to_lookup_rows(df: DataFrame, insight: str, key: str | None) -> DataFrame:
    """Select `insight_name`, `lookup_value` (null if the key column is missing), `cells` and the sort key `place`."""
    key_field = find_column(df.schema, key)
    return df.selectExpr(
        f"{sql_string_literal(insight)} AS insight_name",
        f"{as_text(key_field) if key_field else 'CAST(NULL AS string)'} AS lookup_value",
        f"array({', '.join(map(as_text, df.schema))}) AS cells",
        f"{sort_key(df.schema)} AS place",
    )


def _get_smallest_row_per_key(
    df: DataFrame,
    requests: Sized,
    insight: str,
    key: str,
    key_literals: list[bytes] | None,
) -> DataFrame:
    """Return the smallest row's `cells` per key, limited to requested keys if they can be pushed down or broadcast."""
    if key_literals and (key_field := find_column(df.schema, key)):
        df = df.where(build_pushdown_filter(key_field, key_literals))
    candidates_df = _to_lookup_rows(df, insight, key)
    if fits_broadcast(requests):
        candidates_df = candidates_df.join(
            broadcast(requests.rows), list(LOOKUP_KEY_COLUMNS), "left_semi"
        )
    return candidates_df.groupBy(*LOOKUP_KEY_COLUMNS).agg(
        min_by("cells", "place").alias("cells")
    )
