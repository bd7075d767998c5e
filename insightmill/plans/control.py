"""Control tables: current and previous checksum snapshots, changed insight names and statuses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from insightmill.functions import status as S
from insightmill.operators.execution import Sized, run_concurrently
from insightmill.operators.keyed import split_by_keys, upsert_by_key
from insightmill.operators.token_lists import filter_by_status
from insightmill.sources.shards import ShardedTable
from insightmill.sources.workspace import Workspace

CURRENT = "csum_current"
VAULT = "csum_vault"
RUNNABLE = "runnable_insights"
STATUS = "status"

CONTROL_TABLES = {
    CURRENT: "insight_name string, version string, csum string",
    VAULT: "insight_name string, version string, csum string",
    RUNNABLE: "insight_name string",
    STATUS: "insight string, status string",
}

# Status transition for each update type, as a function of the previous status.
STATUS_RULES: dict[str, Callable[[Column], Column]] = {
    "changed": S.mark_changed,
    "regenerate": lambda _: S.mark_regenerate(),
    "processed": S.mark_processed,
}


def create_control_tables(workspace: Workspace, *names: str) -> None:
    """Create the named control tables (all by default). Existing tables keep their rows."""
    for name in names or CONTROL_TABLES:
        if name == STATUS:
            get_status_table(workspace)
        else:
            workspace.create_table(name, CONTROL_TABLES[name])


def get_status_table(workspace: Workspace) -> ShardedTable:
    """Return the status table. Updates rewrite only the affected shards."""
    return ShardedTable(workspace, STATUS, CONTROL_TABLES[STATUS], ["insight"])


def import_state(
    workspace: Workspace,
    vault: DataFrame | None = None,
    statuses: DataFrame | None = None,
) -> None:
    """Import checksums and statuses from another installation, matching columns by position."""
    tables = {
        name: rows
        for name, rows in ((VAULT, vault), (STATUS, statuses))
        if rows is not None
    }
    run_concurrently(
        workspace.spark,
        *(
            lambda name=name: overwrite_table(workspace, name, tables[name])
            for name in tables
        ),
    )


def overwrite_table(workspace: Workspace, name: str, rows: DataFrame) -> int:
    """Overwrite a control table, matching columns by position, and return the row count."""
    column_names = [field.split()[0] for field in CONTROL_TABLES[name].split(",")]
    string_rows = rows.toDF(*column_names).selectExpr(
        *(f"CAST({column} AS string) AS {column}" for column in column_names)
    )
    return (
        get_status_table(workspace).replace(string_rows)
        if name == STATUS
        else workspace.replace_table(name, string_rows)
    )


def pending(statuses: DataFrame) -> DataFrame:
    """Return the status rows that are pending a rebuild."""
    return filter_by_status(statuses, "status", S.PENDING)


def upsert_statuses(workspace: Workspace, statuses: DataFrame) -> None:
    """Upsert `(insight, status)` rows, which must be unique by insight. Other statuses are unchanged."""
    get_status_table(workspace).update(
        statuses, lambda existing, updates: upsert_by_key(existing, updates, "insight")
    )


def remove_statuses(workspace: Workspace, insights: DataFrame) -> None:
    """Delete the status of each insight in a single-column DataFrame of names."""
    names = insights.toDF("insight")
    get_status_table(workspace).update(
        names, lambda existing, keys: split_by_keys(existing, keys, "insight").others
    )


def mark(
    workspace: Workspace, insights: DataFrame, rule: Callable[[Column], Column]
) -> None:
    """Apply a status transition once per insight in a single-column DataFrame of names, inserting missing rows."""

    def apply_rule(existing: DataFrame, keys: Sized) -> DataFrame:
        return upsert_by_key(
            existing, keys, "insight", lambda old, _: {"status": rule(old["status"])}
        )

    get_status_table(workspace).update(insights.toDF("insight"), apply_rule)
