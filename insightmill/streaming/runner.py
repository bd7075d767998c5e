"""Start checkpointed streaming queries and backfill them from a log table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from insightmill.functions.times import epoch_minutes
from insightmill.operators.execution import rebind_to_session
from insightmill.sources import files
from insightmill.sources.workspace import Workspace, require_valid_name

Job = Callable[[DataFrame, Workspace], StreamingQuery]


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing in the workspace under `name`.

    With a trigger interval `every`, such as '1 minute', the query runs until stopped; otherwise it ends once
    it has caught up. Spark retries the last batch after a crash, so `process_batch` must be idempotent.
    """
    # Rebind each batch: it belongs to the stream's cloned session, where adaptive query execution is disabled.
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{workspace.root}/streams/{require_valid_name(name)}"
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                rebind_to_session(workspace.spark, batch_df), batch_id
            )
        )
        .start()
    )


class Inbox:
    """Expose a log table as a file `stream`, one batch at a time; `batch_col` gives each row's batch number."""

    def __init__(self, log_df: DataFrame, batch_col: Column) -> None:
        self._spark = log_df.sparkSession
        scratch_dir = files.scratch_path(self._spark, "replay")
        self._waiting = f"{scratch_dir}/waiting"
        self._delivered = f"{scratch_dir}/inbox"
        log_df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
            self._waiting
        )
        files.make_folder(self._spark, self._delivered)
        reader = self._spark.readStream.schema(log_df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._delivered)

    def deliver(self, batch_number: int) -> None:
        """Move one batch's files into the stream's source directory."""
        if f"batch={batch_number}" in files.list_names(self._spark, self._waiting):
            files.rename(
                self._spark,
                f"{self._waiting}/batch={batch_number}",
                f"{self._delivered}/{batch_number}",
            )


def replay(
    log_df: DataFrame,
    arrival_col: str,
    workspace: Workspace,
    job: Job,
    num_batches: int = 3,
) -> Workspace:
    """Backfill a streaming job from a log table, split by arrival time into similarly sized batches.

    Each batch's files are delivered to an `Inbox`, and the job runs on the reopened workspace until it
    has caught up. The job therefore restarts between batches and resumes from persisted state only.
    Returns the workspace after the final run.
    """
    minute = epoch_minutes(col(arrival_col))
    upper_bounds = log_df.select(
        percentile_approx(minute, [(i + 1) / num_batches for i in range(num_batches)])
    ).first()[0]
    inbox = Inbox(
        log_df,
        sum(
            ((minute > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
            lit(0),
        ),
    )
    for batch_number in range(num_batches):
        inbox.deliver(batch_number)
        workspace = workspace.reopened()
        job(inbox.stream, workspace).awaitTermination()
    return workspace
