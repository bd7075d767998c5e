"""Match triggered runs with their completions and flag the runs that time out."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from insightmill.functions.times import hours_interval
from insightmill.operators.joins import aggregate_as_of
from insightmill.sources.workspace import Workspace
from insightmill.streaming.daily_tables import DailyTable
from insightmill.streaming.runner import start

RUN_STATES = "run_states"
RUN_TIMEOUT_HOURS = 24

_WRITE_DDL = "write_id bigint, insight string, write_kind string, workflow_id string, written_at timestamp_ntz"
_RUN_DDL = """write_id bigint, insight string, workflow_id string, triggered_at timestamp_ntz,
    processed_at timestamp_ntz, run_state string"""
_ONE_DAY = timedelta(days=1)


def compute_run_states(writes: DataFrame, now: Column) -> DataFrame:
    """Return one row per 'triggered' write with its `run_state`, given deduplicated status writes.

    A run is 'done' if a 'processed' write for its insight follows within `RUN_TIMEOUT_HOURS`, 'stuck' if
    the timeout has expired by `now`, and 'open' otherwise. One completion can close several runs.
    """
    triggers_df = writes.where("write_kind = 'triggered'").drop("write_kind")
    completions_df = writes.where("write_kind = 'processed'").withColumn(
        "next_completion", col("written_at")
    )
    aggregations = {"next_completion": F.min}
    matched_df = aggregate_as_of(
        triggers_df,
        completions_df,
        ["insight"],
        "written_at",
        aggregations,
        forward=True,
    )
    deadline = col("written_at") + hours_interval(RUN_TIMEOUT_HOURS)
    is_done = col("next_completion") <= deadline
    return matched_df.select(
        "write_id",
        "insight",
        "workflow_id",
        col("written_at").alias("triggered_at"),
        when(is_done, col("next_completion")).alias("processed_at"),
        when(is_done, "done")
        .when(now > deadline, "stuck")
        .otherwise("open")
        .alias("run_state"),
    )


def watch_runs(
    writes: DataFrame, workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the `run_states` table from a stream of status writes, using the latest write time as `now`.

    A late-arriving completion still closes a run marked as stuck. A batch recomputes only its own days, the
    day before each, and the last two days with runs, since no other partition can contain an open run.
    """
    writes_table = DailyTable(
        workspace, f"{RUN_STATES}__writes", _WRITE_DDL, "written_at"
    )
    runs_table = DailyTable(workspace, RUN_STATES, _RUN_DDL, "triggered_at")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = batch_df.select(
            "write_id", "insight", "write_kind", "workflow_id", "written_at"
        ).distinct()
        if not (
            batch_days := writes_table.merge(
                incoming_df,
                lambda existing_df, updates: existing_df.union(updates.rows).distinct(),
            )
        ):
            return
        affected_days = {
            *batch_days,
            *(day - _ONE_DAY for day in batch_days),
            *runs_table.days()[-2:],
        }
        now = (
            writes_table.read(writes_table.days()[-1:])
            .select(F.max("written_at"))
            .scalar()
        )
        next_day_completions_df = writes_table.read(
            {day + _ONE_DAY for day in affected_days} - affected_days
        ).where("write_kind = 'processed'")
        runs_table.rewrite(
            affected_days,
            compute_run_states(
                writes_table.read(affected_days).union(next_day_completions_df), now
            ),
        )

    return start(writes, workspace, RUN_STATES, process_batch, every=every)
