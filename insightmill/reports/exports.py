"""Profiling, change tracking and load reconciliation reports for exports.

All functions take export lines in the format described in `plans.export_lines`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, hll_sketch_agg, lead, row_number

from insightmill.functions import json_values as J
from insightmill.operators.execution import (
    checkpointed,
    sized,
    with_column_evaluated_once,
)
from insightmill.operators.joins import join_many_to_one
from insightmill.plans import definitions
from insightmill.plans.export_lines import (
    EXPORT_ID_COLUMNS,
    ITEM_ID_COLUMNS,
    LINE_ID_COLUMNS,
    validate_lines,
    get_items_by_export,
    filter_by_exports,
    get_latest_exports,
    filter_valid_lines,
)
from insightmill.sources.bundles import folder_name

# 2**14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def diff_latest(lines: DataFrame) -> DataFrame:
    """Return the items that each insight's latest export 'added', 'changed' or 'removed'.

    Returns `(insight_name, item_key, change_kind, old_csum, new_csum)`. The last two exports are
    compared in a single aggregation that shuffles checksums instead of line text.
    """
    recency_rank = row_number().over(
        Window.partitionBy("insight_name").orderBy(desc("exported_at"))
    )
    last_two_exports = sized(
        lines.select(*EXPORT_ID_COLUMNS)
        .distinct()
        .withColumn("age", recency_rank)
        .where("age <= 2")
    )
    hashed_lines = filter_valid_lines(
        join_many_to_one(lines, last_two_exports, EXPORT_ID_COLUMNS)
    ).selectExpr(
        *ITEM_ID_COLUMNS,
        "age",
        "struct(input_file, line_no, md5(line_text) AS csum) AS line",
    )
    checksums = hashed_lines.groupBy(*ITEM_ID_COLUMNS).agg(
        expr("max(IF(age = 2, line, NULL)).csum AS old_csum"),
        expr("max(IF(age = 1, line, NULL)).csum AS new_csum"),
    )
    change_kind = "CASE WHEN old_csum IS NULL THEN 'added' WHEN new_csum IS NULL THEN 'removed' ELSE 'changed' END"
    return checksums.where("NOT old_csum <=> new_csum").selectExpr(
        *ITEM_ID_COLUMNS, f"{change_kind} AS change_kind", "old_csum", "new_csum"
    )


def build_item_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of items as `(insight_name, item_key, valid_from, valid_to, item)`.

    A version stays valid while consecutive exports contain the same text for its key. `valid_to` is the
    time of the export that changed or removed it, or null if it is current. Lines are deduplicated
    first, so each window partition has one row per export rather than one per line.
    """
    next_exported_at = lead("exported_at").over(
        Window.partitionBy("insight_name").orderBy("exported_at")
    )
    export_timeline = sized(
        lines.select(*EXPORT_ID_COLUMNS)
        .distinct()
        .withColumn("next_at", next_exported_at)
    )
    item_window = "OVER (PARTITION BY insight_name, item_key ORDER BY exported_at)"
    return (
        join_many_to_one(get_items_by_export(lines), export_timeline, EXPORT_ID_COLUMNS)
        .selectExpr(
            "*",
            f"NOT (lag(next_at) {item_window} <=> exported_at AND lag(item) {item_window} <=> item) AS opens",
            f"NOT (lead(exported_at) {item_window} <=> next_at AND lead(item) {item_window} <=> item) AS closes",
        )
        .where("opens OR closes")
        .selectExpr(
            "*", f"IF(closes, next_at, lead(next_at) {item_window}) AS valid_to"
        )
        .where("opens")
        .selectExpr(*ITEM_ID_COLUMNS, "exported_at AS valid_from", "valid_to", "item")
    )


def reconcile_row_counts(lines: DataFrame) -> DataFrame:
    """Break down each export's `rows_delivered` into duplicate rows, rejected lines, overwritten lines and items."""
    per_line = (
        validate_lines(lines)
        .groupBy(*EXPORT_ID_COLUMNS, "item_key", *LINE_ID_COLUMNS)
        .agg(expr("count(*) AS copies"))
    )
    per_key = per_line.groupBy(*EXPORT_ID_COLUMNS, "item_key").agg(
        expr("sum(copies) AS copies"), expr("count(*) AS lines")
    )
    return per_key.groupBy(*EXPORT_ID_COLUMNS).agg(
        expr("sum(copies) AS rows_delivered"),
        expr("sum(copies - lines) AS repeated_rows"),
        expr("sum(IF(item_key IS NULL, lines, 0)) AS rejected_lines"),
        expr("sum(IF(item_key IS NULL, 0, lines - 1)) AS overwritten_lines"),
        expr("count(item_key) AS items"),
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys with conflicting records within one export. `kept_item` is the record that a load keeps."""
    digests = filter_valid_lines(lines).selectExpr(
        *EXPORT_ID_COLUMNS,
        "item_key",
        *LINE_ID_COLUMNS,
        "unhex(sha2(line_text, 256)) AS digest",
    )
    per_key = digests.distinct().groupBy(*EXPORT_ID_COLUMNS, "item_key")
    key_stats = per_key.agg(
        expr("count(*) AS line_count"),
        expr("count(DISTINCT digest) AS variants"),
        expr("count(DISTINCT input_file) AS file_count"),
        expr("max(struct(input_file, line_no)) AS winner"),
    )
    # Shuffle only digests, then join back to fetch the kept text for the few conflicting keys.
    conflicts = sized(
        key_stats.where("variants > 1").selectExpr("* EXCEPT (winner)", "winner.*")
    )
    line_texts = lines.selectExpr(*LINE_ID_COLUMNS, "line_text AS kept_item")
    output_columns = (
        *EXPORT_ID_COLUMNS,
        "item_key",
        "line_count",
        "variants",
        "file_count",
        "kept_item",
    )
    return (
        join_many_to_one(line_texts, conflicts, LINE_ID_COLUMNS)
        .select(*output_columns)
        .distinct()
    )


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    """Deduplicate the lines and return `(insight_name, exported_at, members)` for each that is a JSON object."""
    distinct_lines = lines.select(
        *EXPORT_ID_COLUMNS, *LINE_ID_COLUMNS, "line_text"
    ).distinct()
    parsed = with_column_evaluated_once(
        distinct_lines, "members", J.members(J.parse_deep_json(col("line_text")))
    )
    return parsed.where("members IS NOT NULL").select(*EXPORT_ID_COLUMNS, "members")


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the observed schema: the frequency and first and last export time of each field and JSON type."""
    fields = _parse_json_objects(lines).selectExpr(
        *EXPORT_ID_COLUMNS, "posexplode_outer(members) AS (place, member_name, value)"
    )
    counts = checkpointed(
        fields.groupBy(
            "insight_name", "member_name", J.json_type(col("value")).alias("json_type")
        ).agg(
            expr("count(*) AS line_count"),
            expr("min(exported_at) AS first_exported_at"),
            expr("max(exported_at) AS last_exported_at"),
            # Count each object once: at its first field, or at its single null row if it is empty.
            expr("count_if(coalesce(place, 0) = 0) AS objects"),
        )
    )
    totals = sized(counts.groupBy("insight_name").agg(expr("sum(objects) AS total")))
    return join_many_to_one(
        counts.where("member_name IS NOT NULL"), totals, ["insight_name"]
    ).selectExpr(
        "insight_name",
        "member_name",
        "json_type",
        "line_count",
        "line_count / total AS share",
        "first_exported_at",
        "last_exported_at",
    )


def detect_schema_drift(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare the columns in each insight's latest export with its declared columns, ignoring case.

    Returns `(insight_name, column_name, finding, record_count)`, where `finding` is 'undeclared' or
    'never_exported'. Insights without a readable column list are excluded.
    """
    latest_exports = get_latest_exports(lines)
    definition_files = listing.join(
        latest_exports, folder_name() == latest_exports["insight_name"], "left_semi"
    )
    exports_with_schema = sized(
        latest_exports.join(
            definitions.parse_declared_columns(definition_files), "insight_name"
        )
    )
    declared_columns = exports_with_schema.rows.selectExpr(
        "insight_name",
        "explode(entries.column_name) AS column_name",
        "true AS declared",
    )
    observed_columns = _parse_json_objects(
        filter_by_exports(lines, exports_with_schema)
    ).selectExpr(
        "insight_name",
        "explode(array_distinct(transform(map_keys(members), name -> lower(name))))",
        "false",
    )
    return (
        declared_columns.union(observed_columns)
        .groupBy("insight_name", "column_name")
        .agg(
            expr("bool_or(declared) AS declared"),
            expr("count_if(NOT declared) AS record_count"),
        )
        .where("NOT declared OR record_count = 0")
        .withColumn("finding", expr("IF(declared, 'never_exported', 'undeclared')"))
        .select("insight_name", "column_name", "finding", "record_count")
    )


def estimate_distinct_keys(lines: DataFrame) -> DataFrame:
    """Estimate the distinct key count per export and per insight. Per-insight rows have a null `exported_at`.

    Only HyperLogLog sketches are shuffled, never keys. An insight's sketch is the union of its export sketches.
    """
    sketch = hll_sketch_agg("item_key", DISTINCT_SKETCH_BITS).alias("sketch")
    per_export = validate_lines(lines).groupBy(*EXPORT_ID_COLUMNS).agg(sketch)
    rollup_rows = per_export.selectExpr(
        "insight_name", "explode(array(exported_at, NULL)) AS exported_at", "sketch"
    )
    return rollup_rows.groupBy(*EXPORT_ID_COLUMNS).agg(
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS key_estimate")
    )


def estimate_size_quantiles(lines: DataFrame) -> DataFrame:
    """Return each insight's exact row count, maximum row size and approximate row size quantiles, in bytes."""
    sizes = lines.selectExpr(
        "insight_name", "CAST(octet_length(line_text) AS bigint) AS size"
    )
    size_stats = sizes.groupBy("insight_name").agg(
        expr("count(*) AS row_count"),
        expr("max(size) AS max_bytes"),
        expr(
            f"percentile_approx(size, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
        ),
    )
    return size_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50_bytes", "q[1] AS p90_bytes", "q[2] AS p99_bytes"
    )
