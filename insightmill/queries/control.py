"""Jobs for change detection, rebuild planning, dispatch and the status table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from insightmill.functions.status import STATE_KEYWORDS
from insightmill.operators.execution import checkpointed
from insightmill.operators.keyed import latest_per_key, lookup_keys, upsert_by_key
from insightmill.operators.sizing import row_count
from insightmill.operators.snapshots import (
    find_changed_rows,
    expand_references,
    find_unchanged_rows,
    union_keys,
)
from insightmill.operators.token_lists import extract_tokens
from insightmill.plans import control, definitions, detection, retirement
from insightmill.plans.item_store import ItemStore
from insightmill.sources.datasets import read_for_parsing, read_table
from insightmill.sources.workspace import Workspace

_FINGERPRINT_COLUMNS = ("insight_version", "csum")


def init_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the control tables, import existing state, rerun the setup, and return their schemas and row counts."""
    workspace = Workspace.scratch(spark)
    control.create_control_tables(workspace)
    _import_state(workspace, data_dir)
    control.create_control_tables(workspace)

    def describe_table(name: str) -> DataFrame:
        table_df = workspace.scan_table(name)
        stack_args = ", ".join(
            f"{n}, '{f.name}', '{f.dataType.simpleString()}'"
            for n, f in enumerate(table_df.schema, 1)
        )
        return row_count(table_df).selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(table_df.schema)}, {stack_args}) AS (column_no, column_name, column_type)",
            "row_count",
        )

    return reduce(DataFrame.union, map(describe_table, control.CONTROL_TABLES))


def detect_changed_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and changed definitions with the pending status assigned by change detection."""
    workspace = _import_state(Workspace.scratch(spark), data_dir)
    return detection.detect_changes(
        workspace, read_table(spark, data_dir, "definition_files")
    )


def plan_execution_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insights that the hourly run selects for a rebuild, with the reason for each."""
    workspace = _import_state(Workspace.scratch(spark), data_dir)
    return detection.plan_rebuilds(
        workspace, read_table(spark, data_dir, "definition_files")
    )


def dispatch_pending_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch each pending insight to a new workflow and return the dispatched insights."""
    workspace = Workspace.scratch(spark)
    control.import_state(
        workspace, statuses=read_table(spark, data_dir, "insight_status")
    )
    return detection.dispatch_pending(
        workspace, read_table(spark, data_dir, "definition_files")
    )


def promote_fingerprint_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the vault with the current fingerprint snapshot and return its contents."""
    workspace = Workspace.scratch(spark)
    control.import_state(
        workspace, vault=read_table(spark, data_dir, "fingerprint_vault")
    )
    control.overwrite_table(
        workspace, control.CURRENT, _build_fingerprint_snapshot(spark, data_dir)
    )
    workspace.promote_snapshot(control.VAULT, workspace.scan_table(control.CURRENT))
    return workspace.scan_table(control.VAULT).withColumnRenamed(
        "version", "insight_version"
    )


def unchanged_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the definitions that need no rebuild, with the number of matching vault rows."""
    vault_df = read_table(spark, data_dir, "fingerprint_vault")
    unchanged_df = find_unchanged_rows(
        _build_fingerprint_snapshot(spark, data_dir),
        vault_df,
        "insight_name",
        _FINGERPRINT_COLUMNS,
    )
    return unchanged_df.withColumnRenamed("matches", "vault_rows")


def outdated_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vault rows of insights that have no stored fingerprint matching an active definition."""
    vault_df = read_table(spark, data_dir, "fingerprint_vault")
    return find_changed_rows(
        vault_df,
        _build_fingerprint_snapshot(spark, data_dir),
        "insight_name",
        _FINGERPRINT_COLUMNS,
    )


def pending_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insights that are pending a rebuild."""
    return control.pending(read_table(spark, data_dir, "insight_status")).select(
        "insight"
    )


def expand_regenerate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each pending insight with the dependencies that it adds to the next rebuild."""
    settings_df = definitions.extract_settings(
        read_table(spark, data_dir, "definition_files"), "depends_on", "regenerate_all"
    )
    settings_df = settings_df.withColumnRenamed("insight_name", "insight")
    pending_df = pending_insights(spark, data_dir)
    return expand_references(
        pending_df, settings_df, "insight", "depends_on", col("regenerate_all")
    )


def rebuild_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the pending insights and the dependencies that they add to the rebuild."""
    dependencies_df = expand_regenerate_references(spark, data_dir).selectExpr(
        "dependency AS insight"
    )
    return union_keys(pending_insights(spark, data_dir), dependencies_df)


def extract_workflow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the workflow IDs and their positions from each status."""
    tokens_df = extract_tokens(
        read_table(spark, data_dir, "insight_status"), "status", STATE_KEYWORDS
    )
    return tokens_df.withColumnRenamed("token", "workflow_id")


def latest_status_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status write for each insight, with all of its columns."""
    return latest_per_key(
        read_table(spark, data_dir, "status_writes"),
        "insight",
        ["written_at", "write_id"],
    )


def starting_status_of_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each status write to its insight's status from before the log began, which is null for a new insight."""
    writes_df = (
        read_table(spark, data_dir, "status_writes")
        .select("insight", "write_id", "write_kind")
        .distinct()
    )
    return lookup_keys(
        read_table(spark, data_dir, "insight_status"), writes_df, "insight"
    )


def current_definition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the definition file listing after upserting the latest uploads and dropping deleted files."""
    uploads_df = definitions.get_latest_uploads(
        read_table(spark, data_dir, "definition_uploads")
    )
    listing_df = read_table(spark, data_dir, "definition_files")
    merged_df = upsert_by_key(
        listing_df,
        uploads_df.withColumnRenamed("uploaded_at", "modified_at"),
        "file_path",
    )
    return merged_df.where("file_bytes IS NOT NULL")


def upsert_status_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one batch per merge rule and return the status table with each row's `origin`."""
    workspace = Workspace.scratch(spark)
    initial_status_df = read_table(spark, data_dir, "insight_status")
    control.import_state(workspace, statuses=initial_status_df)
    writes_df = read_table(spark, data_dir, "status_writes").where(
        col("write_kind").isin(*control.STATUS_RULES)
    )
    batches_df = checkpointed(writes_df.select("insight", "write_kind").distinct())
    for write_kind, rule in control.STATUS_RULES.items():
        control.mark(
            workspace,
            batches_df.where(col("write_kind") == write_kind).select("insight"),
            rule,
        )

    origin_sql = "CASE WHEN known IS NULL THEN 'inserted' WHEN written THEN 'updated' ELSE 'kept' END AS origin"
    return (
        workspace.scan_table(control.STATUS)
        .join(
            initial_status_df.selectExpr("insight", "true AS known"), "insight", "left"
        )
        .join(
            batches_df.selectExpr("insight", "true AS written").distinct(),
            "insight",
            "left",
        )
        .selectExpr("insight", "status", origin_sql)
    )


def retire_deleted_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire deleted insights and return each insight's remaining vault, status and item counts and rows removed."""
    workspace = _import_state(Workspace.scratch(spark), data_dir)
    ItemStore(workspace).load_items(read_for_parsing(spark, data_dir, "export_lines"))
    retired_df = retirement.retire_deleted(
        workspace, current_definition_files(spark, data_dir)
    )
    removed_counts_df = retired_df.selectExpr(
        "insight_name", f"{' + '.join(retirement.STATE_COUNT_COLUMNS)} AS removed_rows"
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in (*retirement.STATE_COUNT_COLUMNS, "removed_rows")
    )
    joined_df = retirement.summarize_stored_state(workspace).join(
        removed_counts_df, "insight_name", "full_outer"
    )
    return joined_df.selectExpr(
        "insight_name", "removed_rows IS NOT NULL AS retired", *count_exprs
    )


def _build_fingerprint_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return definitions.snapshot(read_table(spark, data_dir, "definition_files"))


def _import_state(workspace: Workspace, data_dir: str) -> Workspace:
    table_names = "fingerprint_vault", "insight_status"
    control.import_state(
        workspace,
        *(read_table(workspace.spark, data_dir, name) for name in table_names),
    )
    return workspace
