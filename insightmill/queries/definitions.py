"""Queries that read, validate and audit insight definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from insightmill.operators.settings import filter_active
from insightmill.plans import api_schema, definitions
from insightmill.plans.dry_run import dry_run
from insightmill.reports import definition_history
from insightmill.sources import files
from insightmill.sources.bundles import scan_bundles
from insightmill.sources.datasets import read_table, create_scratch_workspace
from insightmill.sources.folders import is_plain_path, write_files


def scan_definition_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complete definition, with the raw bytes of its three files."""
    return definitions.bundle_files(
        read_table(spark, data_dir, "definition_files")
    ).dropna()


def scan_definition_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the definition files to a scratch directory and read back the complete definitions.

    Definitions whose name is empty, `.` or `..` are excluded because those are not valid directory names.
    """
    files_df = read_table(spark, data_dir, "definition_files").where(
        is_plain_path(col("file_path"))
    )
    chunks_df = files_df.selectExpr("file_path", "0 AS place", "file_bytes AS content")
    root = write_files(chunks_df, files.scratch_path(spark, "definitions"))
    return scan_bundles(
        spark, root, definitions.DEFINITION_FILE_COLUMNS, "insight_name"
    )


def validate_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each definition folder as active, or report the first reason it is excluded."""
    bundles_df = definitions.bundle_files(
        read_table(spark, data_dir, "definition_files")
    )
    return definitions.classify_definitions(bundles_df).select(
        "insight_name", "verdict"
    )


def unparked_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insights whose config has a `run_code` and is not parked (disabled)."""
    configs_df = definitions.get_valid_configs(
        read_table(spark, data_dir, "definition_files")
    )
    return filter_active(configs_df, "run_code", definitions.PARKED).select(
        "insight_name"
    )


def normalize_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings of each parseable config, using defaults for missing or invalid values."""
    return definitions.extract_settings(read_table(spark, data_dir, "definition_files"))


def derive_api_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each declared column to its lookup API type, or null if the type is unsupported."""
    return api_schema.derive_api_columns(
        read_table(spark, data_dir, "definition_files")
    )


def render_api_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each insight's GraphQL type and query field, or report why it cannot be published."""
    return api_schema.render_graphql_types(
        read_table(spark, data_dir, "definition_files")
    )


def dry_run_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each definition would build, reporting the first error if it would not."""
    workspace = create_scratch_workspace(spark, data_dir, "site_visits")
    return dry_run(
        workspace,
        read_table(spark, data_dir, "definition_files"),
        ["site_visits"],
        database="insights",
    )


def replay_hourly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the results of each hourly change detection run from the upload log."""
    table_names = "definition_files", "definition_uploads"
    return definition_history.detect_hourly_changes(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def column_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that uploads added, dropped, retyped or reordered."""
    table_names = "definition_files", "definition_uploads"
    return definition_history.diff_column_lists(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def orphaned_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fingerprints, statuses and exports orphaned by deleted definitions."""
    table_names = (
        "definition_files",
        "definition_uploads",
        "fingerprint_vault",
        "insight_status",
        "export_lines",
    )
    return definition_history.find_orphaned_state(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
