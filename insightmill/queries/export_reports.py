"""Reporting queries over exported data."""

from pyspark.sql import DataFrame, SparkSession

from insightmill.reports import exports
from insightmill.sources.datasets import read_for_parsing, read_table


def diff_latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, changed or removed by each insight's latest export."""
    return exports.diff_latest(read_for_parsing(spark, data_dir, "export_lines"))


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each item with its validity period (SCD Type 2)."""
    return exports.build_item_history(read_for_parsing(spark, data_dir, "export_lines"))


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each export's delivered row count with its duplicate, rejected, overwritten and loaded rows."""
    return exports.reconcile_row_counts(
        read_for_parsing(spark, data_dir, "export_lines")
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting records in one export, where a load would silently drop a record."""
    return exports.find_key_conflicts(read_for_parsing(spark, data_dir, "export_lines"))


def profile_item_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in each insight's records."""
    return exports.profile_json_fields(read_table(spark, data_dir, "export_lines"))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each insight's latest export and its declared columns."""
    return exports.detect_schema_drift(
        *(
            read_table(spark, data_dir, name)
            for name in ("export_lines", "definition_files")
        )
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct key count per export and across all exports of each insight."""
    return exports.estimate_distinct_keys(
        read_for_parsing(spark, data_dir, "export_lines")
    )


def approx_item_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size quantiles per insight for capacity planning."""
    return exports.estimate_size_quantiles(read_table(spark, data_dir, "export_lines"))
