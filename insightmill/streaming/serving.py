"""Streams around the keyed stores: load them, answer from them, and watch the traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from insightmill.functions.times import hour_start, hours_interval
from insightmill.operators.execution import run_concurrently
from insightmill.plans.item_store import ItemStore
from insightmill.plans.lookups import parse_requests, join_store_items, with_outcomes
from insightmill.sources.batches import BatchTable
from insightmill.sources.workspace import Workspace, parse_columns
from insightmill.streaming.daily_tables import make_totals_writer
from insightmill.streaming.deliveries import DeduplicationStore
from insightmill.streaming.runner import start

ANSWERS = "lookup_answers"
TRAFFIC = "lookup_traffic"
LATE_REQUESTS = "late_requests"

_ANSWER_DDL = """request_id bigint, method_name string, lookup_value string, outcome string, item string,
    received_at timestamp_ntz, exported_at timestamp_ntz"""


def load_exports(
    lines: DataFrame, workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Load export lines as they land. An export may span batches, and may come after a newer one."""
    store = ItemStore(workspace)
    return start(lines, workspace, store.name, store.load, every=every)


def answer_lookups(
    requests: DataFrame,
    workspace: Workspace,
    *,
    store: ItemStore | None = None,
    check_key: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request's `outcome`, `item` and the `exported_at` that it was looked up in to the answers, once.

    Every batch sees the latest builds, loads and retirements in `store`, by default the workspace's own,
    whoever made them. `check_key` refuses requests under another name than the store's key.
    """
    store, seen = store or ItemStore(workspace), DeduplicationStore(workspace, ANSWERS)
    table = BatchTable(workspace, ANSWERS, _ANSWER_DDL)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Answering a repeated batch again could give other items than its clients have seen.
        if not table.has(batch_id):
            answers = join_store_items(
                store, parse_requests(seen.first_deliveries(batch, batch_id))
            )
            answers = with_outcomes(answers, check_key=check_key)
            table.append(answers.select(*parse_columns(_ANSWER_DDL).names), batch_id)

    return start(requests, workspace, ANSWERS, apply_batch, every=every)


def count_traffic(
    requests: DataFrame,
    workspace: Workspace,
    *,
    max_delay_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Keep `(hour_start, method_name, requests, malformed)` current in the traffic table.

    A request that was received more than `max_delay_hours` after it was made is set aside among the
    late requests. That is decided by its own two times and not by a watermark, so the counts do not
    depend on where batches begin and end.
    """
    too_late = col("received_at") > col("requested_at") + hours_interval(
        max_delay_hours
    )

    def totals(rows: DataFrame) -> DataFrame:
        hour = hour_start(col("requested_at")).alias("hour_start")
        malformed = expr(
            "count_if(insight_name IS NULL OR lookup_value IS NULL) AS malformed"
        )
        return (
            parse_requests(rows)
            .groupBy(hour, "method_name")
            .agg(expr("count(*) AS requests"), malformed)
        )

    add = make_totals_writer(
        workspace, TRAFFIC, totals(requests).schema, ["hour_start", "method_name"]
    )
    late = BatchTable(workspace, LATE_REQUESTS, requests.schema.toNullable().toDDL())
    seen = DeduplicationStore(workspace, TRAFFIC)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new = seen.first_deliveries(batch, batch_id)
        run_concurrently(
            workspace.spark,
            lambda: add(totals(new.where(~too_late)), batch_id),
            lambda: late.append(new.where(too_late), batch_id),
        )

    return start(requests, workspace, TRAFFIC, apply_batch, every=every)
