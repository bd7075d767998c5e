"""Crashes and long histories. The final results of the streams are compared with SQL elsewhere."""

from datetime import datetime

import pytest
from pyspark.sql.functions import count

from insightmill.operators.execution import sized, written
from insightmill.plans.item_store import ItemStore
from insightmill.queries import streams
from insightmill.sources.datasets import COLUMNS, read_table
from insightmill.sources.workspace import Workspace
from insightmill.streaming import definitions, insights, serving, statuses
from insightmill.streaming.deliveries import DeduplicationStore
from tests.support import assert_rows, data_files, make_df, explain_plan


def test_a_first_delivery_counts_however_late_and_a_copy_never(
    spark, workspace, tmp_path
):
    ddl = "id int, made_at timestamp_ntz, received_at timestamp_ntz"
    made = datetime(1960, 1, 1)
    arrivals = [
        made,
        datetime(2025, 3, 1),
        datetime(2025, 3, 20),
        datetime(2025, 3, 12),
        datetime(2025, 3, 1),
        None,
    ]
    stream = spark.readStream.schema(ddl).parquet(str(tmp_path))
    for batch in ([0, 1, 1], [1, 2], [1, 2, 3, 5], [0, 1, 2, 3, 4, 5]):
        make_df(
            spark, ddl, [(number, made, arrivals[number]) for number in batch]
        ).write.parquet(str(tmp_path), "append")
        query = insights.maintain_hourly_insight(
            stream,
            workspace,
            name="t",
            time="made_at",
            group_by=[],
            measures=[count("*").alias("events")],
        )
        query.awaitTermination()
    assert_rows(workspace.scan_table("t").select("hour_start", "events"), [(made, 6)])


def test_a_batch_is_compared_with_its_own_days_only(spark, workspace):
    seen = DeduplicationStore(workspace, "t")
    ddl = "id int, received_at timestamp_ntz"
    seen.first_deliveries(make_df(spark, ddl, [(1, datetime(2025, 3, 1))]), 0)
    for path in data_files(seen.folder):
        path.write_bytes(b"made unreadable for this test")
    later = [(2, datetime(2025, 3, 2))]
    for batch_id, expected in ((1, later), (1, later), (2, [])):
        assert_rows(
            seen.first_deliveries(make_df(spark, ddl, later * 2), batch_id), expected
        )


def test_a_running_answer_stream_picks_up_a_new_export(spark, workspace, tmp_path):
    server = Workspace.scratch(spark)
    store = ItemStore(workspace.separate_reader())
    requests = spark.readStream.schema(COLUMNS["lookup_requests"]).parquet(
        str(tmp_path)
    )
    query = serving.answer_lookups(
        requests, server, store=store, every="50 milliseconds"
    )
    expected = []
    try:
        for day in (1, 2):
            moment, item = datetime(2025, 3, day), f'{{"k":"x","day":{day}}}'
            ItemStore(workspace).load(
                make_df(
                    spark,
                    COLUMNS["export_lines"],
                    [("f", 1, "a", "k", item, moment, moment)],
                )
            )
            request = (day, "get_a", "k", '{"k":"x"}', moment, moment)
            make_df(spark, COLUMNS["lookup_requests"], [request]).write.parquet(
                str(tmp_path), "append"
            )
            query.processAllAvailable()
            expected.append((day, item))
    finally:
        query.stop()
    assert_rows(
        server.scan_table(serving.ANSWERS).select("request_id", "item"), expected
    )


@pytest.mark.parametrize("writes_per_fold", [3, 1000])
def test_a_history_longer_than_one_fold_is_applied_in_full(
    spark, either_join, writes_per_fold
):
    kinds = [
        "changed",
        "triggered",
        "triggered",
        "processed",
        "changed",
        "triggered",
        "changed",
    ]
    rows = [
        ("long", datetime(2025, 3, 9), number, kind, f"id{number}")
        for number, kind in enumerate(kinds)
    ]
    rows += [
        ("long", None, None, "set", "old"),
        ("gone", datetime(2025, 3, 9), 9, "deleted", None),
    ]
    ddl = "insight string, written_at timestamp_ntz, write_id bigint, write_kind string, value string"
    folded = statuses.fold_writes(make_df(spark, ddl, rows[::-1]), writes_per_fold)
    assert_rows(folded, [("long", "PENDING,PROCESSING,old,id1,id2,id5")])


def test_later_folds_carry_only_the_unfinished_histories(
    spark, either_join, monkeypatch
):
    lengths = {"short": 1, "almost": 2, "exact": 3, "long": 6}
    carried = []

    def written_and_noted(history):
        stored = written(history)
        carried.append({row.insight for row in stored.collect()})
        return stored

    monkeypatch.setattr(statuses, "written", written_and_noted)
    rows = [
        (name, datetime(2025, 3, 9), n, "changed", None)
        for name, length in lengths.items()
        for n in range(length)
    ]
    ddl = "insight string, written_at timestamp_ntz, write_id bigint, write_kind string, value string"
    folded = statuses.fold_writes(make_df(spark, ddl, rows), writes_per_fold=3)
    assert_rows(
        folded, [(name, "PENDING," * length + " ") for name, length in lengths.items()]
    )
    assert carried == [{"exact", "long"}, {"long"}]


@pytest.mark.parametrize(
    "max_gathered", [0, 4, 100], ids=["joined", "both", "gathered"]
)
def test_only_busy_histories_need_a_join_to_be_extended(
    spark, either_join, monkeypatch, max_gathered
):
    monkeypatch.setattr(statuses, "MAX_GATHERED_WRITES", max_gathered, raising=False)
    day = datetime(2025, 3, 9)
    kinds = ["changed", "deleted", "changed", "regenerate", "processed"]
    busy = [("busy", day, number, kind, None) for number, kind in enumerate(kinds)]
    others = [
        ("gone", day, 7, "deleted", None),
        ("new", day, 8, "changed", None),
        (None, day, 9, "changed", None),
    ]
    untouched, *replaced = [
        (name, None, None, "set", "old") for name in ("untouched", "busy", "gone")
    ]
    ddl = "insight string, written_at timestamp_ntz, write_id bigint, write_kind string, value string"
    stored = make_df(spark, ddl, [untouched, *replaced])
    arrived = make_df(spark, ddl, 2 * (busy + others))
    extended = statuses._extend_history(stored, sized(arrived))
    assert_rows(extended, [untouched, *busy[3:], *others])
    assert ("Join" in explain_plan(extended)) == (max_gathered < 2 * len(busy))
