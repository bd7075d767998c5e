"""Hourly steps that decide what to rebuild: change detection, planning and dispatch.

Each step operates on whole tables and never collects definitions or statuses to the driver.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from insightmill.functions import status as S
from insightmill.operators.execution import checkpointed, run_concurrently
from insightmill.operators.snapshots import (
    find_changed_rows,
    expand_references,
    union_keys,
)
from insightmill.plans import control, definitions
from insightmill.plans.build_log import BuildLog
from insightmill.plans.control import CURRENT, RUNNABLE, STATUS, VAULT
from insightmill.sources.workspace import Workspace


def detect_changes(workspace: Workspace, listing: DataFrame) -> DataFrame:
    """Find new and changed definitions, mark them as pending and persist the checksums.

    Returns `(insight_name, insight_version, csum, status)`. The `VAULT` table is overwritten last, so if
    a run fails before then, the next run detects the same changes instead of losing them.
    """
    control.create_control_tables(workspace, VAULT, STATUS)
    control.overwrite_table(workspace, CURRENT, definitions.snapshot(listing))
    current = workspace.scan_table(CURRENT)

    changed = find_changed_rows(
        current,
        workspace.scan_table(VAULT),
        "insight_name",
        ["version", "csum"],
        unique=True,
    )
    if control.overwrite_table(workspace, RUNNABLE, changed.select("insight_name")):
        control.mark(workspace, workspace.scan_table(RUNNABLE), S.mark_changed)
    control.overwrite_table(workspace, VAULT, current)

    return (
        current.join(workspace.scan_table(RUNNABLE), "insight_name", "left_semi")
        .join(_read_statuses(workspace), "insight_name")
        .withColumnRenamed("version", "insight_version")
    )


def plan_rebuilds(workspace: Workspace, listing: DataFrame) -> DataFrame:
    """Run change detection and return `(insight_name, reason, status)` for each insight to rebuild.

    `reason` is 'changed', 'pending' if the insight was already pending, or 'regenerate' if it is a direct
    dependency of a changed or pending insight with `regenerate_all` set. Every planned insight is left
    pending, with its completion marker cleared.
    """
    detect_changes(workspace, listing)
    changed = workspace.scan_table(RUNNABLE).withColumn("reason", lit("changed"))
    pending = control.pending(_read_statuses(workspace))
    dependency_settings = definitions.extract_settings(
        listing, "depends_on", "regenerate_all"
    )
    dependency_rebuilds = (
        expand_references(
            pending,
            dependency_settings,
            "insight_name",
            "depends_on",
            col("regenerate_all"),
        )
        .selectExpr("dependency AS insight_name", "'regenerate' AS reason")
        .distinct()
        .withColumn("status", S.mark_regenerate())
    )
    direct_rebuilds = pending.join(changed, "insight_name", "left").selectExpr(
        "insight_name", "coalesce(reason, 'pending') AS reason", "status"
    )
    plan = checkpointed(
        union_keys(direct_rebuilds, dependency_rebuilds, distinct=False)
    )
    run_concurrently(
        workspace.spark,
        lambda: control.upsert_statuses(
            workspace, plan.selectExpr("insight_name AS insight", "status")
        ),
        lambda: BuildLog(workspace).clear_markers(plan),
    )
    return plan


def dispatch_pending(workspace: Workspace, listing: DataFrame) -> DataFrame:
    """Assign each pending insight a new workflow ID, retire its previous IDs and mark it as processing.

    Returns `(insight, engine, retired_ids, status_prefix, workflow_id)`. The new status is the
    concatenation of the last two columns. An insight without a valid config stays pending.
    """
    engines = definitions.extract_settings(listing, "engine").withColumnRenamed(
        "insight_name", "insight"
    )
    status = col("status")
    remaining_tokens = when(
        expr("size(retired_ids) = 0"), S.remove_status_token(status, S.PENDING)
    )
    dispatched = checkpointed(
        control.pending(workspace.scan_table(STATUS))
        .join(engines, "insight")
        .withColumn("retired_ids", S.extract_workflow_ids(status))
        .select(
            "insight",
            "engine",
            "retired_ids",
            S.processing_prefix(remaining_tokens).alias("status_prefix"),
            S.generate_workflow_id(col("insight"), lit(uuid.uuid4().hex)).alias(
                "workflow_id"
            ),
        )
    )
    control.upsert_statuses(
        workspace,
        dispatched.selectExpr("insight", "status_prefix || workflow_id AS status"),
    )
    return dispatched


def _read_statuses(workspace: Workspace) -> DataFrame:
    return workspace.scan_table(STATUS).withColumnRenamed("insight", "insight_name")
