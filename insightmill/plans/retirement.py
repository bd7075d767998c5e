"""Clean up the stored state of insights whose definition was deleted, since change detection ignores deletions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from insightmill.operators.execution import Sized, run_concurrently, sized
from insightmill.operators.joins import join_many_to_one
from insightmill.plans import control
from insightmill.plans.api_entries import list_api_entries
from insightmill.plans.build import drop_insight
from insightmill.plans.build_log import BuildLog
from insightmill.plans.item_store import ItemStore
from insightmill.sources.bundles import folder_name
from insightmill.sources.workspace import Workspace

STATE_COUNT_COLUMNS = ("vault_rows", "status_rows", "items")


def summarize_stored_state(workspace: Workspace) -> DataFrame:
    """Return `STATE_COUNT_COLUMNS` per `insight_name` with a fingerprint, status, table or (possibly empty) store."""
    control.create_control_tables(workspace, control.VAULT, control.STATUS)
    snapshot = ItemStore(workspace).snapshot()
    names_by_source = {
        "vault_rows": workspace.scan_table(control.VAULT).select("insight_name"),
        "status_rows": workspace.scan_table(control.STATUS).select("insight"),
        "items": snapshot.rows().rows.select("insight_name"),
        "stores": snapshot.groups.rows.select("insight_name"),
        "tables": list_api_entries(workspace).select("insight_name"),
    }
    tagged_df = reduce(
        DataFrame.union,
        (df.withColumn("held", lit(source)) for source, df in names_by_source.items()),
    )
    return (
        tagged_df.dropna()
        .groupBy("insight_name")
        .agg(*(count_if(col("held") == c).alias(c) for c in STATE_COUNT_COLUMNS))
    )


def retire_deleted(workspace: Workspace, listing_df: DataFrame) -> DataFrame:
    """Delete the state of insights with no definition folder and return their prior `summarize_stored_state` rows.

    This removes each insight's items, status and fingerprints and, if it was built, its tables, views and API entry.
    A folder exists as long as it contains any file, so disabled and invalid definitions are retained, as are vault
    rows with a null name. The operation is idempotent, and the next run completes one that failed midway.
    """
    folders_df = listing_df.select(folder_name().alias("insight_name")).distinct()
    in_vault_metric = expr("count_if(vault_rows > 0) AS in_vault")
    retired = sized(
        summarize_stored_state(workspace).join(folders_df, "insight_name", "left_anti"),
        in_vault_metric,
    )
    run_concurrently(
        workspace.spark,
        lambda: ItemStore(workspace).remove(retired.select("insight_name")),
        lambda: control.remove_statuses(
            workspace, retired.rows.where("status_rows > 0").select("insight_name")
        ),
        lambda: _remove_fingerprints(workspace, retired),
    )
    build_log = BuildLog(workspace)
    built_df = list_api_entries(workspace).join(
        retired.rows, "insight_name", "left_semi"
    )
    for row in built_df.select("insight_name").toLocalIterator():
        drop_insight(workspace, row.insight_name, build_log)
    build_log.merge_files()
    return retired.rows


def _remove_fingerprints(workspace: Workspace, retired: Sized) -> None:
    if retired.metrics["in_vault"]:
        vault_df = workspace.scan_table(control.VAULT)
        control.overwrite_table(
            workspace,
            control.VAULT,
            join_many_to_one(vault_df, retired, ["insight_name"], "left_anti"),
        )
