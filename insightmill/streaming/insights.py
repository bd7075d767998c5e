"""Update an aggregate insight incrementally from its source stream instead of rebuilding it on a schedule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from insightmill.functions.times import hour_start
from insightmill.sources.workspace import Workspace
from insightmill.streaming.daily_tables import make_totals_writer
from insightmill.streaming.deliveries import DeduplicationStore
from insightmill.streaming.runner import start


def maintain_hourly_insight(
    events: DataFrame,
    workspace: Workspace,
    *,
    name: str,
    time: str,
    group_by: Sequence[str],
    measures: Sequence[Column],
    arrival_col: str = "received_at",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `measures`, which must be counts or sums, per `hour_start` and group in the table `name`.

    Each event is counted once, even if it is late or duplicated; see `DeduplicationStore`. Events with
    a null `time` are dropped.
    """

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(hour_start(col(time)).alias("hour_start"), *group_by).agg(
            *measures
        )

    write_totals = make_totals_writer(
        workspace, name, aggregate_hourly(events).schema, ["hour_start", *group_by]
    )
    dedup_store = DeduplicationStore(workspace, name, arrival_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_totals(
            aggregate_hourly(
                dedup_store.first_deliveries(batch_df.where(isnotnull(time)), batch_id)
            ),
            batch_id,
        )

    return start(events, workspace, name, process_batch, every=every)
