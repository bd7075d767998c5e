"""Incrementally maintain the definition checksum snapshot from a stream of uploads.

The table has one row per folder, holding the latest write to each of its three files and the checksum.
A batch reclassifies only the affected folders and reads only their shards.
Deletions are stored as tombstones, so a late upload cannot restore a deleted file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from insightmill.operators.execution import Sized
from insightmill.operators.keyed import split_by_keys
from insightmill.plans.definitions import (
    DEFINITION_FILE_COLUMNS,
    classify_definitions,
    get_latest_file_writes,
)
from insightmill.sources.shards import ShardedTable
from insightmill.sources.workspace import Workspace
from insightmill.streaming.runner import start

LIVE_SNAPSHOT = "live_snapshot"

_WRITE_TYPE = (
    "struct<uploaded_at: timestamp_ntz, upload_id: bigint, file_bytes: binary>"
)
_DDL = ", ".join(
    [
        "insight_name string, insight_version string, csum string, first_csum string",
        *(f"{column} {_WRITE_TYPE}" for column in DEFINITION_FILE_COLUMNS),
    ]
)


def initialize_snapshot(workspace: Workspace, listing_df: DataFrame) -> None:
    """Seed the snapshot from the file listing taken before the first upload, unless it already has rows."""
    table = _table(workspace)
    if table.is_empty():
        baseline_df = listing_df.selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS uploaded_at",
            "bigint(NULL) AS upload_id",
        )
        table.replace(
            _build_snapshot_rows(get_latest_file_writes(baseline_df), first_csum="csum")
        )


def follow_uploads(
    uploads: DataFrame, workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of uploads into the snapshot, tolerating duplicate and out-of-order delivery."""
    table = _table(workspace)

    def merge_uploads(existing_df: DataFrame, updates: Sized) -> DataFrame:
        matched_df, unmatched_df = split_by_keys(existing_df, updates, "insight_name")
        grouped_writes = matched_df.unionByName(
            updates.rows, allowMissingColumns=True
        ).groupBy("insight_name")
        return unmatched_df.union(
            _build_snapshot_rows(
                grouped_writes.agg(
                    *(
                        F.max(name).alias(name)
                        for name in ("first_csum", *DEFINITION_FILE_COLUMNS)
                    )
                )
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.update(get_latest_file_writes(batch_df), merge_uploads)

    return start(uploads, workspace, LIVE_SNAPSHOT, process_batch, every=every)


def read_live_snapshot(workspace: Workspace) -> DataFrame:
    """Return the active definitions with their `change_kind` since the initial snapshot: 'new', 'changed' or 'same'."""
    change_kind = "CASE WHEN first_csum IS NULL THEN 'new' WHEN first_csum <> csum THEN 'changed' ELSE 'same' END"
    active_df = _table(workspace).read().where("csum IS NOT NULL")
    return active_df.selectExpr(
        "insight_name", "insight_version", "csum", f"{change_kind} AS change_kind"
    )


def _table(workspace: Workspace) -> ShardedTable:
    return ShardedTable(workspace, LIVE_SNAPSHOT, _DDL, ["insight_name"])


def _build_snapshot_rows(
    folders_df: DataFrame, first_csum: str = "first_csum"
) -> DataFrame:
    file_contents = {
        column: col(f"{column}.file_bytes") for column in DEFINITION_FILE_COLUMNS
    }
    return classify_definitions(
        folders_df.withColumn("writes", struct(*DEFINITION_FILE_COLUMNS)).withColumns(
            file_contents
        )
    ).selectExpr(
        "insight_name",
        "insight_version",
        "csum",
        f"{first_csum} AS first_csum",
        "writes.*",
    )
