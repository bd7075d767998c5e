"""Reports that compare lookup requests with the exports that serve them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    lit,
    row_number,
)

from insightmill.operators import presence
from insightmill.operators.execution import sized
from insightmill.operators.joins import (
    aggregate_as_of,
    fits_broadcast,
    join_many_to_one,
)
from insightmill.plans.export_lines import (
    EXPORT_ID_COLUMNS,
    ITEM_ID_COLUMNS,
    LINE_ID_COLUMNS,
    get_items_by_export,
    filter_by_exports,
    get_latest_exports,
    filter_valid_lines,
)
from insightmill.plans.lookups import METHOD_PREFIX, LOOKUP_KEY_COLUMNS, parse_requests
from insightmill.sources.layouts import Layout
from insightmill.sources.workspace import Workspace

# Up to this many exports per insight, a linear search for each request is faster than sorting the requests.
_MAX_SHORT_HISTORY_LENGTH = 200
_SKETCH_MERGE_TASKS = 64


def _parse_valid_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).where(
        "insight_name IS NOT NULL AND lookup_value IS NOT NULL"
    )


def answer_requests_as_of(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve each request for an exported insight against the export that was current at request time.

    Returns `(request_id, insight_name, lookup_value, exported_at, item)`.
    """
    valid_requests = (
        _parse_valid_requests(requests)
        .selectExpr("request_id", *LOOKUP_KEY_COLUMNS, "requested_at AS at")
        .distinct()
    )
    as_of_requests = _with_current_export(
        valid_requests, lines.select(*EXPORT_ID_COLUMNS).distinct()
    ).select("request_id", *LOOKUP_KEY_COLUMNS, "exported_at")
    sized_requests = sized(as_of_requests)
    required_lines = filter_by_exports(
        lines, sized(sized_requests.rows.select(*EXPORT_ID_COLUMNS).distinct())
    )
    items = get_items_by_export(required_lines).withColumnRenamed(
        "item_key", "lookup_value"
    )
    return join_many_to_one(
        sized_requests, items, [*LOOKUP_KEY_COLUMNS, "exported_at"], "left"
    ).select(*as_of_requests.columns, "item")


def _with_current_export(requests: DataFrame, exports: DataFrame) -> DataFrame:
    """Add `exported_at` to requests for exported insights. Short histories are broadcast to avoid a shuffle."""
    history_length = count("*").over(Window.partitionBy("insight_name"))
    sized_exports = sized(
        exports.withColumn("history", history_length),
        expr("coalesce(max(history), 0) AS longest"),
    )
    if (
        fits_broadcast(sized_exports)
        and sized_exports.metrics["longest"] <= _MAX_SHORT_HISTORY_LENGTH
    ):
        export_times = sized_exports.rows.groupBy("insight_name").agg(
            collect_list("exported_at").alias("times")
        )
        current_export_time = expr("array_max(filter(times, time -> time <= at))")
        return requests.join(broadcast(export_times), "insight_name").withColumn(
            "exported_at", current_export_time
        )
    exported_insights = sized(sized_exports.rows.select("insight_name").distinct())
    matched_requests = join_many_to_one(
        requests, exported_insights, ["insight_name"], "left_semi"
    )
    export_events = sized_exports.rows.withColumn("at", col("exported_at"))
    return aggregate_as_of(
        matched_requests, export_events, ["insight_name"], "at", {"exported_at": F.max}
    )


def find_top_missed_keys(
    requests: DataFrame, lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return `(insight_name, place, lookup_value, misses)` for each insight's most requested missing keys."""
    latest_exports = sized(get_latest_exports(lines))
    stored_keys = (
        filter_valid_lines(filter_by_exports(lines, latest_exports))
        .select(*ITEM_ID_COLUMNS)
        .toDF(*LOOKUP_KEY_COLUMNS)
        .distinct()
    )
    request_counts = (
        _parse_valid_requests(requests)
        .groupBy(*LOOKUP_KEY_COLUMNS)
        .agg(count_distinct("request_id").alias("misses"))
    )
    missed_keys = join_many_to_one(
        request_counts, latest_exports, ["insight_name"], "left_semi"
    ).join(stored_keys, list(LOOKUP_KEY_COLUMNS), "left_anti")
    # Spark applies the rank limit in each task before the shuffle, so a high-traffic insight does not cause skew.
    rank = row_number().over(
        Window.partitionBy("insight_name").orderBy(desc("misses"), "lookup_value")
    )
    return missed_keys.select(
        "insight_name", rank.alias("place"), "lookup_value", "misses"
    ).where(col("place") <= top_n)


def summarize_store_usage(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the number of lines loaded with the number of requests served for each exported insight."""
    line_counts = (
        lines.select(*EXPORT_ID_COLUMNS, *LINE_ID_COLUMNS)
        .distinct()
        .groupBy(*EXPORT_ID_COLUMNS)
        .count()
    )
    export_stats = line_counts.groupBy("insight_name").agg(
        expr("count(*) AS exports"), expr("sum(count) AS lines_exported")
    )
    request_stats = (
        requests.select("request_id", "method_name", "requested_at")
        .distinct()
        .groupBy("method_name")
        .agg(expr("count(*) AS served"), expr("max(requested_at) AS last_requested_at"))
    )
    return export_stats.join(
        request_stats, expr(f"method_name = '{METHOD_PREFIX}' || insight_name"), "left"
    ).selectExpr(
        "insight_name",
        "exports",
        "lines_exported",
        "coalesce(served, 0) AS requests",
        "last_requested_at",
        "lines_exported / served AS lines_per_request",
    )


def find_hot_keys(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return `(method_name, lookup_value, request_estimate)` for keys with at least `min_share` of all deliveries.

    Frequent-item sketches are built in a single pass, so the long tail of keys is never shuffled. Estimates
    never undercount, and overcount by at most one seventh of `min_share`.
    """
    max_items_tracked = int(20 / min_share)
    num_candidates = int(2 / min_share)
    valid_requests = parse_requests(requests).where(
        "method_name IS NOT NULL AND lookup_value IS NOT NULL"
    )
    pairs = valid_requests.selectExpr(
        "to_json(array(method_name, lookup_value)) AS pair",
        f"spark_partition_id() % {_SKETCH_MERGE_TASKS} AS lane",
    )
    partial_sketches = pairs.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would raise an error.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        .where(col("count") >= floor(col("total") * min_share))
        .selectExpr("from_json(item, 'array<string>') AS pair", "count")
        .selectExpr(
            "pair[0] AS method_name",
            "pair[1] AS lookup_value",
            "count AS request_estimate",
        )
    )


def store_key_bloom_filter(workspace: Workspace, name: str, lines: DataFrame) -> None:
    """Store a Bloom filter of the keys in the latest exports. The keys themselves are not stored."""
    line_counts = lines.groupBy(*EXPORT_ID_COLUMNS).count()
    latest_exports = line_counts.groupBy("insight_name").agg(
        expr("max(exported_at) AS exported_at"),
        expr("max_by(count, exported_at) AS lines"),
    )
    sized_exports = sized(latest_exports, expr("coalesce(sum(lines), 0) AS lines"))
    word_count = presence.get_bloom_word_count(sized_exports.metrics["lines"])
    bloom_filter = presence.build_bloom_filter(
        filter_valid_lines(filter_by_exports(lines, sized_exports)),
        ITEM_ID_COLUMNS,
        word_count,
    )
    workspace.replace_table(
        name,
        bloom_filter,
        Layout(key=("word_no",), properties={"words": str(word_count)}),
    )


def screen_requests(workspace: Workspace, name: str, requests: DataFrame) -> DataFrame:
    """Return `(insight_name, lookup_value, maybe_present)` per requested key, using only a stored Bloom filter."""
    bloom_filter = workspace.sized_table(name)
    word_count = int(workspace.version(name).layout.properties["words"])
    return presence.probe_bloom_filter(
        _parse_valid_requests(requests).select(*LOOKUP_KEY_COLUMNS).distinct(),
        bloom_filter,
        LOOKUP_KEY_COLUMNS,
        word_count,
    )
