"""Queries that backfill each streaming job from its event log in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, greatest, lit

from insightmill.plans import control
from insightmill.plans.item_store import ItemStore
from insightmill.plans.refresh import Refresh, run_cycle
from insightmill.plans.retirement import retire_deleted
from insightmill.sources.bundles import folder_name
from insightmill.sources.datasets import (
    COLUMNS,
    read_for_parsing,
    read_table,
    table_path,
)
from insightmill.sources.workspace import Workspace
from insightmill.streaming import definitions, runs, serving
from insightmill.streaming.insights import maintain_hourly_insight
from insightmill.streaming.runner import Inbox, replay
from insightmill.streaming.statuses import maintain_statuses

_LATER_WEEKS = ("2025-03-10", "2025-03-17", "2025-03-24")


def stream_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files in arrival order and return the contents of the keyed stores."""
    lines = read_for_parsing(spark, data_dir, "export_lines")
    workspace = replay(
        lines, "landed_at", Workspace.scratch(spark), serving.load_exports
    )
    return (
        ItemStore(workspace)
        .items()
        .rows.select("insight_name", "item_key", "exported_at", "item")
    )


def stream_definition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all definition uploads and return the resulting fingerprint snapshot."""
    workspace = Workspace.scratch(spark)
    definitions.initialize_snapshot(
        workspace, read_table(spark, data_dir, "definition_files")
    )
    uploads = read_table(spark, data_dir, "definition_uploads")
    return definitions.read_live_snapshot(
        replay(uploads, "received_at", workspace, definitions.follow_uploads)
    )


def stream_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all status writes and return the resulting status table."""
    workspace = Workspace.scratch(spark)
    control.import_state(
        workspace, statuses=read_table(spark, data_dir, "insight_status")
    )
    writes = read_table(spark, data_dir, "status_writes")
    return replay(writes, "received_at", workspace, maintain_statuses).scan_table(
        control.STATUS
    )


def stream_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all status writes and return the state of every triggered run."""
    writes = read_table(spark, data_dir, "status_writes")
    workspace = replay(writes, "received_at", Workspace.scratch(spark), runs.watch_runs)
    return workspace.scan_table(runs.RUN_STATES).drop("day")


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lookup requests and return the stored responses."""
    workspace = Workspace.scratch(spark)
    ItemStore(workspace).load_items(read_for_parsing(spark, data_dir, "export_lines"))
    workspace = replay(
        read_table(spark, data_dir, "lookup_requests"),
        "received_at",
        workspace,
        serving.answer_lookups,
    )
    return workspace.scan_table(serving.ANSWERS).select(
        "request_id", "method_name", "lookup_value", "item"
    )


def serve_during_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve four weeks of lookups from one long-lived reader while a loader replaces the underlying stores."""
    loader = Workspace.scratch(spark)
    server = Workspace.scratch(spark)
    store = ItemStore(loader.separate_reader())
    export_inbox = Inbox(
        read_for_parsing(spark, data_dir, "export_lines"), _week_number("landed_at")
    )
    request_inbox = Inbox(
        read_table(spark, data_dir, "lookup_requests"), _week_number("received_at")
    )
    for week in range(1, len(_LATER_WEEKS) + 2):
        export_inbox.deliver(week)
        serving.load_exports(export_inbox.stream, loader).awaitTermination()
        request_inbox.deliver(week)
        serving.answer_lookups(
            request_inbox.stream, server, store=store
        ).awaitTermination()
    responses = server.scan_table(serving.ANSWERS)
    return responses.select(
        "request_id",
        _week_number("received_at").alias("round_no"),
        "exported_at",
        "item",
    )


def serve_insight_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve lookups from one long-lived reader while two keyed insights are built and rebuilt, and one is retired."""
    builder = Workspace.scratch(spark)
    server = Workspace.scratch(spark)
    store = ItemStore(builder.separate_reader())
    round_no = greatest(_week_number("received_at") - 1, lit(1))
    request_inbox = Inbox(read_table(spark, data_dir, "lookup_requests"), round_no)
    keyed_insights = "site_summary", "account_profile"
    first_edition = read_table(spark, data_dir, "release_files").where("edition = 1")
    definition_files = first_edition.where(
        folder_name().isin("clean_visits", *keyed_insights)
    )

    def serve_batch(batch_no: int) -> None:
        request_inbox.deliver(batch_no)
        serving.answer_lookups(
            request_inbox.stream, server, store=store, check_key=True
        ).awaitTermination()

    builder.attach(
        "visit_log", table_path(data_dir, "site_visits"), columns=COLUMNS["site_visits"]
    )
    builder.publish_view(
        "site_visits",
        "SELECT * FROM visit_log WHERE received_at < TIMESTAMP_NTZ '2025-03-17'",
    )
    run_cycle(builder, definition_files)
    serve_batch(1)
    builder.publish_view("site_visits", "SELECT * FROM visit_log")
    Refresh(builder, definition_files).with_dependencies(*keyed_insights)
    serve_batch(2)
    retire_deleted(builder, definition_files.where(folder_name() != "account_profile"))
    serve_batch(3)

    parsed_item = from_json("item", "visits bigint, revenue decimal(28,2)")
    responses = server.scan_table(serving.ANSWERS).withColumns(
        {"round_no": round_no, "values": parsed_item}
    )
    return responses.select("request_id", "round_no", "outcome", "values.*")


def stream_lookup_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lookup requests and return request counts per hour and method."""
    requests = read_table(spark, data_dir, "lookup_requests")
    workspace = replay(
        requests, "received_at", Workspace.scratch(spark), serving.count_traffic
    )
    return workspace.scan_table(serving.TRAFFIC).drop("batch_id", "day")


def stream_insight_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all visits and return visit counts, purchases and revenue per hour and site."""
    job = partial(
        maintain_hourly_insight,
        name="hourly_sites",
        time="visited_at",
        group_by=["site_code"],
        measures=[
            expr("count(*) AS visits"),
            expr("count_if(amount > 0) AS purchases"),
            expr("CAST(sum(amount) AS decimal(28,2)) AS revenue"),
        ],
    )
    input_columns = "visit_id", "site_code", "amount", "visited_at", "received_at"
    visits = read_table(spark, data_dir, "site_visits").select(*input_columns)
    workspace = replay(visits, "received_at", Workspace.scratch(spark), job)
    return workspace.scan_table("hourly_sites").drop("batch_id", "day")


def _week_number(time: str) -> Column:
    return expr(
        "1 + "
        + " + ".join(
            f"int({time} >= TIMESTAMP_NTZ '{start}')" for start in _LATER_WEEKS
        )
    )
