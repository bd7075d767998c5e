"""Single-request and batch lookups.

A request has a `request_id`, a `method_name` (`get_` followed by a table name), a `key_name`, and
`arguments`: a JSON object that maps the key name to the lookup value. Requests may be delivered
more than once, so they are deduplicated and each gets one response.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from insightmill.functions import json_values as J
from insightmill.functions.text import quoted, sql_string_literal
from insightmill.operators.conversions import (
    as_text,
    find_column,
    project_api_types,
    stringify_rows,
)
from insightmill.operators.execution import Sized, sized, with_column_evaluated_once
from insightmill.operators.joins import fits_broadcast, join_many_to_one
from insightmill.operators.keyed import (
    filter_by_key,
    get_first_match,
    collect_key_literals,
    lookup_keys,
    build_pushdown_filter,
    measure_requests,
    orderable_columns,
)
from insightmill.plans.api_entries import KEYED_ROUTE, get_api_entry
from insightmill.plans.item_store import ItemStore
from insightmill.plans.keyed_tables import get_key_field, build_typed_column_exprs
from insightmill.sources.groups import (
    ADDRESS,
    PART,
    build_row_address,
    part_numbers_metric,
)
from insightmill.sources.json_lines import parse_record_sql
from insightmill.sources.workspace import Workspace

METHOD_PREFIX = "get_"
LOOKUP_KEY_COLUMNS = ("insight_name", "lookup_value")

_KEY_NAME_AND_VALUE_COLUMNS = ["key_name", "lookup_value"]


class LookupResult(NamedTuple):
    """The result of a single lookup. `value` is None unless the outcome is 'hit'."""

    outcome: str
    value: Any = None


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Replace `arguments` with `insight_name` and `lookup_value`; each is null if malformed."""
    lookup_value = J.string_value(
        J.member(J.parse_object(col("arguments")), col("key_name"))
    )
    insight_name_sql = f"IF(startswith(method_name, '{METHOD_PREFIX}'), substring(method_name, {len(METHOD_PREFIX) + 1}), NULL)"
    parsed_df = with_column_evaluated_once(
        requests_df, "lookup_value", lookup_value
    ).drop("arguments")
    return parsed_df.withColumn("insight_name", expr(insight_name_sql))


def parse_method_target(method: str | None) -> str | None:
    """Extract the table name from a method name, or return None if the prefix is missing."""
    return (
        method.removeprefix(METHOD_PREFIX)
        if method and method.startswith(METHOD_PREFIX)
        else None
    )


def find_rows(workspace: Workspace, method: str, key: str, value: Any) -> DataFrame:
    """Return all rows of the method's target table where column `key` equals `value`."""
    table = parse_method_target(method)
    if table is None:
        raise ValueError(f"method {method!r} does not start with {METHOD_PREFIX!r}")
    if not workspace.in_catalog(table):
        raise LookupError(f"there is no table {table!r}")
    return filter_by_key(workspace.scan_table(table), key, value)


def join_table_rows(
    workspace: Workspace, table: str, requests_df: DataFrame
) -> DataFrame:
    """Left join requests to a stored keyed table on its key columns."""
    version = workspace.version(table)
    if not version or not (layout := version.layout).key:
        raise LookupError(f"there is no keyed table {table!r}")
    num_buckets = (
        layout.buckets if version.row_count and layout.bucket_by == layout.key[0] else 0
    )
    return lookup_keys(
        workspace.sized_version(version), requests_df, layout.key, num_buckets
    )


def join_store_items(store: ItemStore, parsed_df: DataFrame) -> DataFrame:
    """Left join the output of `parse_requests` to the store, adding `exported_at`, `store_key` and `item`.

    All requests are served from the same store snapshot. The scan is pruned to the parts that contain the
    requested insights and, within those, to the buckets of the requested keys.
    """
    snapshot = store.snapshot()
    store_metadata = snapshot.groups.select(
        "insight_name", "exported_at", "key_name AS store_key", PART
    )
    addressed_df = join_many_to_one(
        parsed_df, store_metadata, ["insight_name"], "left"
    ).withColumn(ADDRESS, build_row_address(*LOOKUP_KEY_COLUMNS))
    sized_requests = measure_requests(addressed_df, ADDRESS, part_numbers_metric())
    items = snapshot.parts(sized_requests.metrics["parts"]).select(ADDRESS, "item")
    return lookup_keys(
        items, sized_requests, ADDRESS, snapshot.buckets if items.row_count else 0
    ).drop(ADDRESS, PART)


def with_outcomes(joined_df: DataFrame, *, check_key: bool = False) -> DataFrame:
    """Add `outcome` to the output of `join_store_items`: 'bad_request', 'unknown_insight', 'miss' or 'hit'.

    With `check_key`, a request whose `key_name` differs from the store's key gets 'wrong_key' and a null item.
    """
    outcome = (
        when(isnull("insight_name") | isnull("lookup_value"), "bad_request")
        .when(isnull("exported_at"), "unknown_insight")
        .when(expr("NOT key_name <=> store_key" if check_key else "false"), "wrong_key")
        .when(isnull("item"), "miss")
        .otherwise("hit")
    )
    return joined_df.withColumns(
        {"outcome": outcome, "item": when(outcome == "hit", col("item"))}
    )


def lookup_from_store(store: ItemStore, requests_df: DataFrame) -> DataFrame:
    """Return `(request_id, lookup_value, outcome, item)` for each request, without validating its key name."""
    joined_df = join_store_items(
        store,
        parse_requests(requests_df)
        .select("request_id", *LOOKUP_KEY_COLUMNS)
        .distinct(),
    )
    return with_outcomes(joined_df).select(
        "request_id", "lookup_value", "outcome", "item"
    )


def find_item(store: ItemStore, insight: str, key: str) -> DataFrame | None:
    """Return the row for `key`, if any, reading one bucket of one part. Return None if the insight has no store."""
    snapshot = store.snapshot()
    group_df = filter_by_key(snapshot.groups.rows, "insight_name", insight).withColumn(
        "lookup_value", lit(key)
    )
    if not (
        location := group_df.select(
            PART, build_row_address(*LOOKUP_KEY_COLUMNS).alias(ADDRESS)
        ).first()
    ):
        return None
    return filter_by_key(
        snapshot.parts([location[PART]]).rows, ADDRESS, location[ADDRESS]
    )


def get_item(store: ItemStore, method: str | None, value: Any) -> LookupResult:
    """Look up one item. This is the single-request equivalent of `lookup_from_store`."""
    insight = parse_method_target(method)
    if insight is None or not isinstance(value, str):
        return LookupResult("bad_request")
    if (item_df := find_item(store, insight, value)) is None:
        return LookupResult("unknown_insight")
    rows = item_df.select("item").collect()
    return LookupResult("hit", rows[0].item) if rows else LookupResult("miss")


@dataclass(frozen=True)
class TableResolver:
    """Resolves lookups in a table with non-unique keys, returning the first matching row as strings.

    Requests may use any of `lookup_columns`, whose values are compared as strings. Matches are sorted
    ascending by `order` (default: all orderable columns). Results contain `columns` (default: all).
    The outcome is '400' for a method without the prefix, '500' for an unknown table or column or a
    missing value, and otherwise 'miss' or 'hit'.
    """

    workspace: Workspace
    table: str
    lookup_columns: Sequence[str]
    order: Sequence[str] = ()
    columns: Sequence[str] = ()

    def answer_all(self, requests_df: DataFrame) -> DataFrame:
        """Return `request_id`, `outcome` and the result columns for each request.

        The table is scanned once for all requests, with filter pushdown when there are few lookup values.
        """
        parsed_df = (
            parse_requests(requests_df)
            .select("request_id", "key_name", *LOOKUP_KEY_COLUMNS)
            .distinct()
        )
        error_code = when(isnull("insight_name"), "400")
        if not self.workspace.in_catalog(self.table):
            null_columns = (
                lit(None).cast("string").alias(name) for name in self.columns
            )
            return parsed_df.select(
                "request_id",
                error_code.otherwise("500").alias("outcome"),
                *null_columns,
            )

        is_valid = (
            (col("insight_name") == self.table)
            & col("key_name").isin(*self.lookup_columns)
            & isnotnull("lookup_value")
        ).eqNullSafe(True)
        outcome = (
            error_code.when(~is_valid, "500")
            .when(isnull("_first"), "miss")
            .otherwise("hit")
        )
        used_columns = collect_set(when(is_valid, col("key_name"))).alias("columns")
        sized_requests = measure_requests(
            parsed_df, when(is_valid, col("lookup_value")), used_columns
        )
        results_df = join_many_to_one(
            sized_requests,
            self._first_rows(sized_requests.where(is_valid)),
            _KEY_NAME_AND_VALUE_COLUMNS,
            "left",
        ).select(
            "request_id",
            outcome.alias("outcome"),
            when(is_valid, col("_first")).alias("_first"),
        )
        return stringify_rows(
            results_df.select("request_id", "outcome", "_first.*"), keep=["request_id"]
        )

    def answer(
        self, method: str | None, key: str | None, arguments: Mapping[str, Any]
    ) -> LookupResult:
        """Resolve a single request as `answer_all` would. On a hit, the value is a dict of strings."""
        table = parse_method_target(method)
        if table is None:
            return LookupResult("400")
        is_valid = (
            table == self.table
            and key in self.lookup_columns
            and self.workspace.in_catalog(table)
        )
        if not is_valid or not isinstance(value := arguments.get(key), str):
            return LookupResult("500")
        table_df = self.workspace.scan_table(table)
        match_df = get_first_match(table_df, key, value, self.order)
        row = stringify_rows(
            match_df.select(*map(quoted, self.columns or table_df.columns))
        ).first()
        return (
            LookupResult("miss") if row is None else LookupResult("hit", row.asDict())
        )

    def _first_rows(self, requests: Sized) -> Sized:
        """Return the first row per lookup column and value, limited to the requested values when there are few."""
        table_df = self.workspace.scan_table(self.table)
        if (key_literals := collect_key_literals(requests, "lookup_value")) is not None:
            predicates = (
                build_pushdown_filter(find_column(table_df.schema, name), key_literals)
                for name in requests.metrics["columns"]
            )
            table_df = table_df.where(reduce(or_, predicates, lit(False)))
        key_structs = [
            expr(
                f"({sql_string_literal(name)} AS key_name, {as_text(find_column(table_df.schema, name))} AS lookup_value)"
            )
            for name in self.lookup_columns
        ]
        candidates_df = table_df.select(
            inline(array(*key_structs)),
            struct(*map(quoted, self.order or orderable_columns(table_df))).alias(
                "_order"
            ),
            struct(*map(quoted, self.columns or table_df.columns)).alias("_first"),
        ).where("lookup_value IS NOT NULL")
        if fits_broadcast(requests):
            candidates_df = candidates_df.join(
                broadcast(requests.rows), _KEY_NAME_AND_VALUE_COLUMNS, "left_semi"
            )
        return sized(
            candidates_df.groupBy(*_KEY_NAME_AND_VALUE_COLUMNS).agg(
                expr("min_by(_first, _order) AS _first")
            )
        )


def parse_item_records(
    workspace: Workspace, insight: str, items: DataFrame, *keep: str
) -> DataFrame:
    """Parse `item_key` and `item` into a built insight's declared columns, preceded by the `keep` expressions."""
    schema = workspace.scan_table(insight).schema
    column_exprs = build_typed_column_exprs(
        schema, get_key_field(schema, get_api_entry(workspace, insight).insight_key)
    )
    return with_column_evaluated_once(
        items, "record", expr(parse_record_sql("item", schema))
    ).selectExpr(*keep, *column_exprs)


def lookup_typed(
    workspace: Workspace, insight: str, requests_df: DataFrame
) -> DataFrame:
    """Return `request_id`, `lookup_value`, `found` and the values in API types for one keyed insight's requests."""
    key = _get_insight_key(workspace, insight)
    parsed_df = parse_requests(
        filter_by_key(requests_df, "method_name", METHOD_PREFIX + insight)
    )
    joined_df = join_store_items(
        ItemStore(workspace),
        parsed_df.select("request_id", "key_name", *LOOKUP_KEY_COLUMNS).distinct(),
    )
    metadata_exprs = (
        "request_id AS _id",
        "lookup_value AS _value",
        "outcome = 'hit' AS _found",
    )
    items_df = with_outcomes(joined_df, check_key=True).withColumn(
        "item_key", col("lookup_value")
    )
    records_df = parse_item_records(workspace, insight, items_df, *metadata_exprs).drop(
        key
    )
    return project_api_types(records_df, "_found").toDF(
        "request_id", "lookup_value", "found", *records_df.columns[3:]
    )


def get_typed_item(workspace: Workspace, insight: str, value: str) -> LookupResult:
    """Look up one item of a keyed insight. On a hit, the value is a dict that uses the lookup API's types."""
    key = _get_insight_key(workspace, insight)
    if (item_df := find_item(ItemStore(workspace), insight, value)) is None:
        return LookupResult("unknown_insight")
    rows = project_api_types(
        parse_item_records(workspace, insight, item_df), key
    ).collect()
    return LookupResult("hit", rows[0].asDict()) if rows else LookupResult("miss")


def _get_insight_key(workspace: Workspace, insight: str) -> str:
    if not (entry := get_api_entry(workspace, insight)):
        raise LookupError(f"there is no built insight {insight!r}")
    if entry.route != KEYED_ROUTE:
        raise LookupError(f"{insight!r} was last built without keyed storage")
    return entry.insight_key
