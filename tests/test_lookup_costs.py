"""Tests for bucket pruning, predicate pushdown and shuffle avoidance in key lookups."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from insightmill.operators import keyed
from insightmill.operators.execution import sized
from insightmill.operators.keyed import filter_by_key, lookup_keys
from insightmill.plans import lookups
from insightmill.plans.build import Definition, build_insight
from insightmill.plans.item_store import ItemStore
from insightmill.plans.lookups import TableResolver, lookup_from_store, join_table_rows
from insightmill.plans.routing import lookup_routed, find_routed_rows
from insightmill.sources.datasets import COLUMNS
from insightmill.sources.layouts import Layout
from insightmill.sources.workspace import Workspace
from insightmill.streaming import serving
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    data_files,
    make_df,
    local,
    explain_plan,
    settings,
)

BUCKETS, MOMENT = 48, "TIMESTAMP_NTZ '2025-03-01'"


def populated_store(spark) -> ItemStore:
    store = ItemStore(Workspace.scratch(spark), buckets=BUCKETS)
    line_expr = """'{"k":"' || id || '"}' AS line_text"""
    metadata_exprs = (
        "'f' AS input_file",
        "id AS line_no",
        "'a' AS insight_name",
        "'k' AS key_name",
        f"{MOMENT} AS exported_at",
    )
    store.load_items(spark.range(20_000).selectExpr(line_expr, *metadata_exprs))
    return store


@pytest.fixture(scope="module")
def store(spark) -> ItemStore:
    return populated_store(spark)


def make_requests(keys_df: DataFrame) -> DataFrame:
    arguments_expr = """'{"k":"' || key || '"}' AS arguments"""
    time_exprs = f"{MOMENT} AS requested_at", f"{MOMENT} AS received_at"
    return keys_df.selectExpr(
        "id AS request_id",
        "'get_a' AS method_name",
        "'k' AS key_name",
        arguments_expr,
        *time_exprs,
    )


def operators_between_scan_and_join(df: DataFrame) -> str:
    """Return the physical plan operators between the store's ORC scan and the first join above it."""
    operators, depth = [], math.inf
    for line in reversed(explain_plan(df).partition("FileScan orc")[0].splitlines()):
        if (indent := len(re.match(r"[ :+-]*", line)[0])) < depth:
            if "Join" in line:
                return " ".join(operators)
            operators, depth = [*operators, line], indent
    raise AssertionError("the store is not joined")


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def corrupt_other_files(workspace: Workspace, table: str, predicate: str) -> int:
    needed_files = {
        local(row[0])
        for row in workspace.scan_table(table)
        .where(predicate)
        .select(input_file_name())
        .collect()
    }
    for path in (other_files := data_files(workspace.home(table)) - needed_files):
        path.write_bytes(b"made unreadable for this test")
    return len(other_files)


def test_lookup_of_ten_keys_prunes_buckets(spark, store, either_join):
    result_df = lookup_from_store(
        store, make_requests(spark.range(5_000).selectExpr("id", "id % 10 - 1 AS key"))
    )
    assert (
        int(
            re.search(
                rf"SelectedBucketsCount: (\d+) out of {BUCKETS}",
                explain_plan(result_df, "formatted"),
            )[1]
        )
        <= 10
    )
    assert_rows(result_df.groupBy("outcome").count(), [("hit", 4_500), ("miss", 500)])


def test_micro_batch_lookup_reads_only_matching_buckets(spark, tmp_path):
    store = populated_store(spark)
    requests_df = make_requests(spark.range(3).selectExpr("id", "id AS key"))
    parts_df = store.workspace.scan_table("items__parts")
    needed_files = {
        local(row[0])
        for row in parts_df.where("line_no < 3").select(input_file_name()).collect()
    }
    assert len(
        other_files := data_files(store.workspace.home("items__parts")) - needed_files
    ) == BUCKETS - len(needed_files)
    for path in other_files:
        path.write_bytes(b"made unreadable for this test")
    requests_df.write.parquet(str(tmp_path), "append")
    stream_df = spark.readStream.schema(requests_df.schema).parquet(str(tmp_path))
    serving.answer_lookups(stream_df, store.workspace).awaitTermination()
    assert_rows(
        store.workspace.scan_table(serving.ANSWERS).select("outcome"), [("hit",)] * 3
    )


def test_lookup_prunes_buckets_above_max_listed_keys(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 5)
    store = populated_store(spark)
    keys_df = spark.range(60).selectExpr("id", "IF(id < 20, id, 7) AS key")
    assert (
        corrupt_other_files(store.workspace, "items__parts", "line_no < 20")
        >= BUCKETS - 20
    )
    for session_settings in ({}, NO_BROADCASTS):
        with settings(spark, session_settings):
            result_df = lookup_from_store(store, make_requests(keys_df))
            assert "Exchange hashpartitioning" not in operators_between_scan_and_join(
                result_df
            )
            assert_rows(result_df.select("outcome"), [("hit",)] * 60)


@pytest.mark.parametrize(
    "key", ["repeat('k', 400000) || id", "double(id) * -1", "timestamp_seconds(id)"]
)
def test_lookup_prunes_buckets_for_keys_that_cannot_be_literals(
    spark, workspace, no_broadcasts, key
):
    df = spark.range(0, 24, 1, 1).selectExpr(f"{key} AS k", "id AS v")
    workspace.replace_table("t", df, Layout(key=["k"], bucket_by="k", buckets=8))
    assert corrupt_other_files(workspace, "t", "v < 3") >= 3
    result_df = join_table_rows(workspace, "t", df.where("v < 3").select("k"))
    assert ("Exchange" in operators_between_scan_and_join(result_df)) == key.startswith(
        "double"
    )
    assert_rows(result_df.select("v"), [(0,), (1,), (2,)])


def test_join_table_rows_handles_empty_inputs_and_rejects_missing_table(
    spark, workspace, no_broadcasts
):
    df = make_df(spark, "k double, v int", [(0.5, 1)])
    layout = Layout(key=["k"], bucket_by="k", buckets=4)
    workspace.replace_table("filled", df, layout)
    workspace.replace_table("empty", df.where("false"), layout)
    assert join_table_rows(workspace, "filled", df.where("false").select("k")).isEmpty()
    assert_rows(join_table_rows(workspace, "empty", df.select("k")), [(0.5, None)])
    with pytest.raises(LookupError):
        join_table_rows(workspace, "absent", df)


def test_small_lookup_pushes_key_filter_down_to_unbucketed_scan(
    spark, workspace, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        lookups,
        "sized",
        lambda df: plans.append(explain_plan(df, "formatted")) or sized(df),
    )
    workspace.refresh_table(
        "a", "k bigint, note string", "SELECT id, 'x' FROM range(0, 100, 1, 1)"
    )
    requests_df = make_requests(
        make_df(spark, "id bigint, key string", enumerate(["7", "07", "x", "99"]))
    )
    result_df = TableResolver(workspace, "a", ["k", "note"], columns=["k"]).answer_all(
        requests_df
    )
    assert_rows(
        result_df,
        [(0, "hit", "7"), (1, "miss", None), (2, "miss", None), (3, "hit", "99")],
    )
    assert "PushedFilters: [In(k, [7,99])]" in plans[0]


def test_large_lookup_uses_bucketed_join_without_shuffling_store(
    spark, store, no_broadcasts
):
    keys_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    result_df = lookup_from_store(store, make_requests(keys_df))
    assert "Bucketed: true" in explain_plan(
        result_df, "formatted"
    ) and "Exchange" not in operators_between_scan_and_join(result_df)
    assert (
        result_df.where("outcome = 'hit'").count()
        == keys_df.where("key < 20000").count()
    )


def test_lookup_keys_prunes_bucketed_table_by_typed_keys(spark, workspace):
    df = spark.range(1_000).selectExpr("id", "-id AS v")
    workspace.replace_table("t", df, Layout(key=["id"], bucket_by="id", buckets=16))
    result_df = lookup_keys(
        workspace.scan_table("t"),
        make_df(spark, "id bigint", [(7,), (7,), (None,)]),
        "id",
    )
    assert "SelectedBucketsCount: 1 out of 16" in explain_plan(result_df, "formatted")
    assert_rows(result_df, [(7, -7), (7, -7), (None, None)])
    assert_rows(
        lookup_keys(
            workspace.scan_table("t"), make_df(spark, "id string", [("07",)]), "id"
        ),
        [("07", -7)],
    )


def test_point_lookup_on_unsorted_integer_key_skips_most_rows(spark, workspace):
    query = "SELECT xxhash64(id), id FROM range(0, 300000, 1, 1)"
    build_insight(
        workspace, Definition("indexed", query, "k bigint, n bigint", key="K")
    )
    workspace.refresh_table("unindexed", "k bigint, n bigint", query)
    key_value = str(spark.sql("SELECT xxhash64(123456L)").first()[0])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = find_routed_rows(workspace, "indexed", key_value)
        assert (
            f"EqualTo(k,{key_value})" in explain_plan(result_df, "formatted")
            and result_df.first().n == 123456
        )
        assert count_scanned_rows(result_df) <= 30_000
        assert (
            count_scanned_rows(
                filter_by_key(workspace.scan_table("unindexed"), "k", key_value)
            )
            == 300_000
        )


@pytest.mark.parametrize(
    ("kind", "values", "hits", "misses"),
    [
        (
            "bigint",
            "7, -8",
            ["7", "-8"],
            ["07", " 7", "7.0", "x", "", "9" * 30, "7) OR (1=1"],
        ),
        (
            "decimal(6,2)",
            "1.5, 100, 0",
            ["1.50", "100.00", "0.00"],
            ["1.5", "1e-999999999", "1.504", "12345678"],
        ),
        (
            "date",
            "DATE '2025-03-09', DATE '1500-01-01'",
            ["2025-03-09", "1500-01-01"],
            ["2025-3-9", "2025-13-01"],
        ),
        ("boolean", "true", ["true"], ["TRUE", "1", "false", "7"]),
        ("double", "-0D, 0.5D", ["0.0", "0.5"], ["-0.0", ".5"]),
        (
            "timestamp_ntz",
            "TIMESTAMP_NTZ '2025-03-09 02:30:00.5'",
            ["2025-03-09 02:30:00.500000"],
            ["2025", ":"],
        ),
    ],
)
def test_index_lookup_matches_only_canonical_key_strings(
    spark, workspace, kind, values, hits, misses
):
    build_insight(
        workspace,
        Definition("t", f"SELECT explode(array({values}, NULL))", f"k {kind}", key="k"),
    )
    keys = [*hits, *misses]
    timestamp = datetime(2025, 3, 1)
    assert [
        key for key in keys if find_routed_rows(workspace, "t", key).collect()
    ] == hits
    requests = [
        (request_id, "get_t", "k", f'{{"k":"{key}"}}', timestamp, timestamp)
        for request_id, key in enumerate(keys)
    ]
    result_df = lookup_routed(
        workspace, make_df(spark, COLUMNS["lookup_requests"], requests)
    )
    assert_rows(
        result_df.select("cells"), [([key] if key in hits else None,) for key in keys]
    )
