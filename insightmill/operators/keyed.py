"""Key-based operators: lookup, deduplication and upsert."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    VariantType,
)

from insightmill.functions.text import quoted
from insightmill.operators.conversions import as_text, find_column, sort_key
from insightmill.operators.execution import Sized, sized
from insightmill.operators.joins import fits_broadcast, join_many_to_one
from insightmill.sources.layouts import bucket_of_key, is_in_buckets

# Maximum count and total size in bytes of the lookup keys pushed down to the scan as literals.
MAX_LISTED_KEYS, _MAX_LISTED_BYTES = 1_000, 2**20
# Above this many lookup keys per bucket, 98% of the buckets are read anyway, so pruning is skipped.
_MAX_KEYS_PER_BUCKET = 4
# Types whose equal values share one string representation and one stored form, and the pattern of those strings.
_EXACT_TYPES = (
    StringType,
    IntegralType,
    DecimalType,
    BooleanType,
    DateType,
    TimestampNTZType,
)
_SIMPLE_LITERAL_PATTERN = re.compile(rb"[-+\d.: ]{1,60}|true|false")
# ORC stores earlier dates in the Julian calendar, so its indexes would miss them.
_FIRST_SAFE_YEAR = b"1583"

Keys = str | Sequence[str]
MergeFn = Callable[[Column, Column], dict[str, Column]]


class KeySplit(NamedTuple):
    """The matched and unmatched rows of a split by key."""

    matched: DataFrame
    others: DataFrame


def as_key_list(key: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [key] if isinstance(key, str) else list(key)


def filter_by_key(rows: DataFrame, key: str, value: Any) -> DataFrame:
    """Return the rows whose key equals `value` exactly. The value is a literal and is never interpreted as SQL.

    A string matches a key of any type with the same `as_text` representation, so '7' matches 7, but '07' and 'x' do not.
    """
    key_field = find_column(rows.schema, key)
    if (
        not isinstance(value, str)
        or not key_field
        or isinstance(key_field.dataType, StringType)
    ):
        return rows.where(col(quoted(key)) == lit(value))
    return rows.where(
        build_pushdown_filter(key_field, [value.encode()])
        & (expr(as_text(key_field)) == value)
    )


def build_pushdown_filter(column: StructField, literals: Iterable[bytes]) -> Column:
    """Build a pushdown predicate that accepts at least the values whose string representation is in `literals`.

    The literals are cast to the column's type, because casting the column to string would prevent pushdown.
    """
    data_type = column.dataType
    candidates = [
        text
        for text in literals
        if isinstance(data_type, StringType) or _SIMPLE_LITERAL_PATTERN.fullmatch(text)
    ]
    if not isinstance(data_type, _EXACT_TYPES) or (
        data_type == DateType() and min(candidates, default=b"2") < _FIRST_SAFE_YEAR
    ):
        return lit(True)

    def to_sql(text: bytes) -> str:
        return (
            f"TRY_CAST(CAST(X'{text.hex()}' AS string) AS {data_type.simpleString()})"
        )

    # The ORC reader fails on a null in the IN list, so literals that fail to cast fall back to a valid value.
    fallback = to_sql(
        b"2000" if isinstance(data_type, (DateType, TimestampNTZType)) else b"0"
    )
    values = (
        map(to_sql, candidates)
        if data_type == StringType()
        else (f"nvl({to_sql(text)}, {fallback})" for text in candidates)
    )
    return (
        expr(f"{quoted(column.name)} IN ({', '.join(values)})")
        if candidates
        else lit(False)
    )


def orderable_columns(rows: DataFrame) -> list[str]:
    """Return the atomic, non-variant columns, which provide a deterministic default sort order."""
    atomic_fields = [f for f in rows.schema if isinstance(f.dataType, AtomicType)]
    return [f.name for f in atomic_fields if not isinstance(f.dataType, VariantType)]


def get_first_match(
    rows: DataFrame, key: str, value: Any, order: Keys = ()
) -> DataFrame:
    """Return the first row with the given key in ascending `order`, or an empty DataFrame if none matches."""
    order = as_key_list(order) or orderable_columns(rows)
    return filter_by_key(rows, key, value).orderBy(*map(quoted, order)).limit(1)


def measure_requests(requests: DataFrame, key: str | Column, *metrics: Column) -> Sized:
    """Materialize requests for `lookup_keys`, and estimate their distinct key count in the same pass."""
    key_col = col(quoted(key)) if isinstance(key, str) else key
    return sized(
        requests,
        approx_count_distinct(key_col.cast("string"), 0.1).alias("keys"),
        *metrics,
    )


def lookup_keys(
    table: DataFrame | Sized, requests: DataFrame | Sized, key: Keys, buckets: int = 0
) -> DataFrame:
    """Left join requests to a table with unique keys; unmatched requests get nulls.

    The cost scales with the requests. A small set of distinct keys is pushed down as literals, so the scan
    reads only the matching buckets and stripes. If the keys are too many or too long for that, bucket pruning
    still applies, provided the table is a scan bucketed into `buckets` by the first key column. The requests are
    broadcast if small enough, or else shuffled to match the buckets: a table bucketed by its only key column
    is never shuffled, unless that column is a float, which Spark normalizes before any join.
    """
    keys = as_key_list(key)
    if not isinstance(requests, Sized):
        if fits_broadcast(table):
            return join_many_to_one(requests, table, keys, "left")
        requests = measure_requests(requests, keys[0])
    key_field = find_column(
        (table.rows if isinstance(table, Sized) else table).schema, keys[0]
    )
    return join_many_to_one(
        requests,
        table.where(_build_scan_filter(key_field, requests, buckets)),
        keys,
        "left",
    )


def collect_key_literals(requests: Sized, key: str) -> list[bytes] | None:
    """Collect the distinct request keys as encoded strings, or return None if they exceed the count or size limit."""
    if _get_key_count(requests) > MAX_LISTED_KEYS:
        return None
    key_expr = as_text(find_column(requests.rows.schema, key))
    distinct_keys = (
        requests.rows.selectExpr(f"binary({key_expr}) AS key").dropna().distinct()
    )
    within_limits = f"count(*) <= {MAX_LISTED_KEYS} AND coalesce(sum(length(key)), 0) <= {_MAX_LISTED_BYTES}"
    return (
        distinct_keys.limit(MAX_LISTED_KEYS + 1)
        .selectExpr(f"IF({within_limits}, collect_list(key), NULL)")
        .collect()[0][0]
    )


def _build_scan_filter(column: StructField, requests: Sized, buckets: int) -> Column:
    """Build a scan predicate that keeps every requested row. Keys of another type format and hash differently."""
    if find_column(requests.rows.schema, column.name).dataType != column.dataType:
        return lit(True)
    if (
        isinstance(column.dataType, _EXACT_TYPES)
        and (literals := collect_key_literals(requests, column.name)) is not None
    ):
        return build_pushdown_filter(column, literals)
    if _get_key_count(requests) >= _MAX_KEYS_PER_BUCKET * buckets:
        return lit(True)
    return is_in_buckets(
        requests.rows.select(collect_set(bucket_of_key(column.name, buckets))).first()[
            0
        ]
    )


def _get_key_count(requests: Sized) -> int:
    return requests.metrics.get("keys", requests.row_count)


def latest_per_key(rows: DataFrame, key: Keys, order: Keys) -> DataFrame:
    """Return the row with the greatest `order` for each key; nulls sort lowest.

    Uses an aggregate instead of a window, so skewed keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(
        rows,
        key,
        lambda values: max_by(values, struct(*map(quoted, as_key_list(order)))),
    )


def smallest_per_key(rows: DataFrame, key: Keys) -> DataFrame:
    """Return the smallest row for each key, comparing column by column with nulls first."""
    return _deduplicate_by_key(
        rows, key, lambda values: min_by(values, expr(sort_key(rows.schema)))
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Keys, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    keys = [quoted(name) for name in as_key_list(key)]
    columns = [quoted(name) for name in rows.columns]
    agg_expr = agg_fn(struct(*(name for name in columns if name not in keys))).alias(
        "_chosen"
    )
    return (
        rows.groupBy(*keys)
        .agg(agg_expr)
        .select(*(c if c in keys else f"_chosen.{c}" for c in columns))
    )


def split_by_keys(rows: DataFrame, named: Sized, key: Keys) -> KeySplit:
    """Split rows by whether their key occurs in `named`. Key comparison is null-safe."""
    key_struct = struct(*map(quoted, as_key_list(key))).alias("_key")
    keyed_df = rows.select("*", key_struct)
    keys = replace(named, rows=named.rows.select(key_struct).distinct())
    return KeySplit(
        *(
            join_many_to_one(keyed_df, keys, ["_key"], how).drop("_key")
            for how in ("left_semi", "left_anti")
        )
    )


def upsert_by_key(
    base: DataFrame, updates: DataFrame | Sized, key: Keys, merge: MergeFn | None = None
) -> DataFrame:
    """Upsert into `base`: insert new keys, update matched rows and keep the rest.

    Keys must be unique in `base`, and updates that share a key must be exact duplicates. Key comparison
    is null-safe. Without `merge`, an update replaces the whole row. Otherwise `merge(old, new)` receives both
    rows as structs, with `old` null for a new key, and returns the columns to set. If the updates
    are small enough to broadcast, unmatched base rows are not shuffled.
    """
    updates = updates if isinstance(updates, Sized) else sized(updates)
    if not fits_broadcast(updates):
        return _merge_updates(base, updates.rows, as_key_list(key), merge)
    matched_df, unmatched_df = split_by_keys(base, updates, key)
    return unmatched_df.union(
        _merge_updates(matched_df, updates.rows, as_key_list(key), merge)
    )


def _merge_updates(
    base: DataFrame, updates: DataFrame, keys: list[str], merge: MergeFn | None
) -> DataFrame:
    key_cols = [quoted(name) for name in keys]
    paired_df = (
        base.selectExpr(*key_cols, "struct(*) AS _old", "NULL AS _new")
        .union(updates.selectExpr(*key_cols, "NULL", "struct(*)"))
        .groupBy(*key_cols)
        .agg(
            expr("any_value(_old, true) AS _old"), expr("any_value(_new, true) AS _new")
        )
    )
    old, new = col("_old"), col("_new")
    value_cols = [name for name in base.columns if name not in keys]
    changes = merge(old, new) if merge else {name: new[name] for name in value_cols}
    merged_cols = {
        name: nvl2(new, changes[name], old[name]) if name in changes else old[name]
        for name in value_cols
    }
    return paired_df.withColumns(merged_cols).select(*map(quoted, base.columns))
