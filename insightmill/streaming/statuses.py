"""Incrementally maintain the status table from a stream of writes that may be late or duplicated.

Writes are not commutative, so a late write requires replaying its insight's history. Little history has to be
retained: a 'regenerate' or 'deleted' write supersedes all earlier writes, regardless of arrival order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from insightmill.functions import status as S
from insightmill.operators.execution import Sized, sized, written
from insightmill.operators.joins import join_many_to_one
from insightmill.operators.keyed import split_by_keys
from insightmill.plans import control
from insightmill.sources.shards import ShardedTable
from insightmill.sources.workspace import Workspace
from insightmill.streaming.runner import start

HISTORY = "status__history"
WRITE_KINDS = (*control.STATUS_RULES, "triggered", "deleted")
# The largest window rank limit that Spark still pushes down before the shuffle.
WRITES_PER_FOLD = 1000
# An insight with more writes than this is treated as a skewed key and never shuffled into a single task.
MAX_GATHERED_WRITES = 100_000

# In the history, a 'set' write is a snapshot that replaces all earlier writes: `value` holds the status.
_HISTORY_DDL = "insight string, written_at timestamp_ntz, write_id bigint, write_kind string, value string"
_RESET_KINDS = ("set", "regenerate", "deleted")
_WRITE_ORDER = "struct(written_at, write_id)"


def maintain_statuses(
    writes: DataFrame, workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of writes to the workspace's status table. This query must be the table's only writer.

    The status and history tables are both sharded by insight, and a batch reads only the affected shards.
    """
    status_table = control.get_status_table(workspace)
    history_table = ShardedTable(workspace, HISTORY, _HISTORY_DDL, ["insight"])
    if history_table.is_empty():
        baseline_df = status_table.read().selectExpr(
            "insight",
            "CAST(NULL AS timestamp_ntz) AS written_at",
            "CAST(NULL AS bigint) AS write_id",
            "'set' AS write_kind",
            "status AS value",
        )
        history_table.replace(baseline_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = batch_df.where(col("write_kind").isin(*WRITE_KINDS)).selectExpr(
            "insight", "written_at", "write_id", "write_kind", "workflow_id AS value"
        )
        updates = history_table.update(incoming_df, _extend_history)

        def recompute_statuses(
            existing_df: DataFrame, updated_keys: Sized
        ) -> DataFrame:
            affected_history_df = split_by_keys(
                history_table.read(updates.metrics["shards"]), updated_keys, "insight"
            ).matched
            return split_by_keys(existing_df, updated_keys, "insight").others.union(
                fold_writes(affected_history_df)
            )

        status_table.update(
            updates.rows.select("insight").distinct(), recompute_statuses
        )

    return start(writes, workspace, control.STATUS, process_batch, every=every)


def _extend_history(history: DataFrame, updates: Sized) -> DataFrame:
    return _since_last_reset(history.union(updates.rows))


def _since_last_reset(history: DataFrame) -> DataFrame:
    """Deduplicate the history and drop the writes that precede each insight's latest reset.

    A window finds the latest resets in one shuffle. Only skewed keys, if any, use an aggregate and join instead.
    """
    last_reset = F.max(when(col("write_kind").isin(*_RESET_KINDS), expr(_WRITE_ORDER)))

    def drop_superseded(df: DataFrame) -> DataFrame:
        return (
            df.where(f"reset IS NULL OR {_WRITE_ORDER} >= reset")
            .drop("reset")
            .distinct()
        )

    def prune_with_window(writes: DataFrame) -> DataFrame:
        return drop_superseded(
            writes.withColumn("reset", last_reset.over(Window.partitionBy("insight")))
        )

    skewed_keys = sized(
        history.groupBy("insight").count().where(col("count") > MAX_GATHERED_WRITES)
    )
    if not skewed_keys.row_count:
        return prune_with_window(history)
    skewed_df, non_skewed_df = split_by_keys(history, skewed_keys, "insight")
    resets = sized(skewed_df.groupBy("insight").agg(last_reset.alias("reset")))
    return prune_with_window(non_skewed_df).unionByName(
        drop_superseded(join_many_to_one(skewed_df, resets, ["insight"], "left"))
    )


def fold_writes(
    history: DataFrame, writes_per_fold: int = WRITES_PER_FOLD
) -> DataFrame:
    """Apply deduplicated writes in order and return the resulting `(insight, status)` rows.

    Each pass folds the oldest `writes_per_fold` writes of every insight into a single write until none
    remain, which bounds the size of in-memory arrays. Finished insights are excluded from later passes,
    so one long history does not increase the cost of the others.
    """
    row_number = F.row_number().over(
        Window.partitionBy("insight").orderBy("written_at", "write_id")
    )
    initial_state = expr(
        "named_struct('write_kind', 'deleted', 'value', CAST(NULL AS string))"
    )
    sorted_writes = expr(
        "sort_array(collect_list(struct(written_at, write_id, write_kind, value)))"
    )
    finished_dfs = []
    while True:
        oldest_df = history.withColumn("place", row_number).where(
            col("place") <= writes_per_fold
        )
        folded = sized(
            oldest_df.groupBy("insight").agg(
                expr(f"max({_WRITE_ORDER}) AS reached"),
                aggregate(sorted_writes, initial_state, _apply_write).alias("state"),
                expr("count(*) AS writes"),
            ),
            expr("coalesce(max(writes), 0) AS longest"),
        )
        finished_dfs.append(
            folded.rows.where(col("writes") < writes_per_fold).select(
                "insight", "state.*"
            )
        )
        if folded.metrics["longest"] < writes_per_fold:
            active_df = reduce(DataFrame.union, finished_dfs).where(
                "write_kind = 'set'"
            )
            return active_df.selectExpr("insight", "value AS status")
        unfinished = sized(folded.rows.where(col("writes") == writes_per_fold))
        states_df = unfinished.rows.select("insight", "reached.*", "state.*")
        pending_df = join_many_to_one(history, unfinished, ["insight"]).where(
            f"{_WRITE_ORDER} > reached"
        )
        history = written(states_df.unionByName(pending_df.select(*states_df.columns)))


def _apply_write(state: Column, write: Column) -> Column:
    kind, status = write["write_kind"], state["value"]
    new_status = when(kind == "set", write["value"]).when(
        kind == "triggered", S.mark_triggered(status, write["value"])
    )
    for rule_kind, rule in control.STATUS_RULES.items():
        new_status = new_status.when(kind == rule_kind, rule(status))
    return struct(
        when(kind == "deleted", kind).otherwise("set").alias("write_kind"),
        new_status.alias("value"),
    )
