import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from insightmill.operators.execution import sized, written
from insightmill.operators.joins import (
    BROADCAST_LIMIT_CONF,
    aggregate_as_of,
    join_many_to_one,
)
from insightmill.operators.keyed import lookup_keys
from tests.support import NO_BROADCASTS, assert_rows, make_df, explain_plan, settings


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
@pytest.mark.parametrize("small_side", ["many", "one", "neither"])
def test_many_to_one_join_matches_standard_join(spark, small_side, how):
    rows = [("hot", n % 40, {"n": n % 3}) for n in range(60)] + [
        ("cold", 1, None),
        ("absent", 2, {}),
        (None, 3, {}),
    ]
    fact_df = make_df(spark, "k string, n int, tags map<string,int>", rows)
    dim_df = make_df(
        spark, "k string, v int", [("hot", 1), ("cold", None), ("unused", 3), (None, 4)]
    )
    sides = (
        sized(side) if name == small_side else side
        for name, side in {"many": fact_df, "one": dim_df}.items()
    )
    assert_rows(join_many_to_one(*sides, ["k"], how), fact_df.join(dim_df, "k", how))


def test_hot_key_is_distributed_across_partitions(spark, no_broadcasts):
    fact_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS k", "id")
    dim_df = spark.range(-1, 30_000).selectExpr("id AS k", "id AS v")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        partition_counts = (
            join_many_to_one(fact_df, dim_df, ["k"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 3_000


def test_broadcast_requires_measured_size_within_limit(spark):
    fact_df = spark.range(10)
    sized_dim = sized(spark.range(3).selectExpr("id", "repeat('é', 500) AS text"))
    assert sized_dim.row_count == 3 and sized_dim.byte_count > 3_000

    def is_broadcast(side, limit: int) -> bool:
        with settings(spark, {BROADCAST_LIMIT_CONF: str(limit)}):
            return "strategy=broadcast" in explain_plan(
                join_many_to_one(fact_df, side, ["id"]), "extended"
            )

    assert is_broadcast(sized_dim, sized_dim.byte_count)
    assert not is_broadcast(sized_dim, sized_dim.byte_count - 1)
    assert not is_broadcast(sized_dim.rows, 10**12)
    with settings(spark, NO_BROADCASTS):
        assert not is_broadcast(sized_dim, 10**12)


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_table_over_limit_is_not_broadcast_despite_small_file_size(spark, how):
    keys_df = written(spark.range(200).selectExpr("concat(repeat('x', 1000), id) AS k"))
    fact_df = keys_df.union(keys_df)
    sized_dim = sized(keys_df)
    with settings(spark, {BROADCAST_LIMIT_CONF: str(sized_dim.byte_count - 1)}):
        joined_df = join_many_to_one(fact_df, sized_dim, ["k"], how)
        assert len(joined_df.collect()) == (0 if how == "left_anti" else 400)
        assert "Broadcast" not in explain_plan(joined_df)


def test_small_lookup_does_not_shuffle_large_table(spark):
    large_df = spark.range(10**10).selectExpr("id AS k", "id AS v")
    plan = explain_plan(
        lookup_keys(large_df, spark.range(3).toDF("k"), "k")
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan) if "Range (0, 10000000000" in line
    )
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for line in plan[scan_index - 2 : scan_index]
    )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("burst_rows", [1000, 5])
def test_aggregate_as_of_matches_brute_force(spark, strict, forward, burst_rows):
    rng = random.Random(5)

    def make_rows(keys: str, count: int) -> list[tuple]:
        timestamps = [
            datetime(1969, 12, 31, 23, 55) + timedelta(seconds=20 * step)
            for step in range(30)
        ]
        return [(rng.choice(keys), rng.choice(timestamps), i) for i in range(count)]

    def is_in_window(event_time: datetime, probe_time: datetime) -> bool:
        return (
            not strict
            if event_time == probe_time
            else (event_time > probe_time) == forward
        )

    probes = make_rows("aaabc", 150)
    events = make_rows("aaabd", 60)
    expected = []
    for key, probe_time, probe_id in probes:
        values = [
            value
            for event_key, event_time, value in events
            if event_key == key and is_in_window(event_time, probe_time)
        ]
        expected.append(
            (
                key,
                probe_time,
                probe_id,
                sum(values) if values else None,
                max(values, default=None),
            )
        )

    result = aggregate_as_of(
        make_df(spark, "k string, at timestamp_ntz, n int", probes),
        make_df(spark, "k string, at timestamp_ntz, total bigint", events).withColumn(
            "top", col("total")
        ),
        ["k"],
        "at",
        {"total": F.sum, "top": F.max},
        strict=strict,
        forward=forward,
        burst_rows=burst_rows,
    )
    assert_rows(result, expected)
    assert ("Join" in explain_plan(result)) == (burst_rows == 5)
