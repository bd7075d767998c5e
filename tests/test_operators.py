import hashlib
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from insightmill.functions import status as S
from insightmill.operators import execution, fingerprints
from insightmill.operators import presence
from insightmill.operators.conversions import (
    UnsupportedColumn,
    project_api_types,
    stringify_rows,
)
from insightmill.operators.fingerprints import fingerprint, set_fingerprint
from insightmill.operators.keyed import (
    filter_by_key,
    get_first_match,
    latest_per_key,
    lookup_keys,
    upsert_by_key,
)
from insightmill.operators.sizing import bucket_count, plan_buckets
from insightmill.operators.snapshots import (
    find_changed_rows,
    expand_references,
    find_unchanged_rows,
    union_keys,
)
from insightmill.operators.token_lists import extract_tokens, filter_by_status
from tests.support import assert_rows, make_df, explain_plan, settings


@pytest.fixture
def countries(spark):
    return make_df(
        spark,
        "`the.key` string, value string",
        [("ca", "2"), ("ca", "1"), ("us", None), ("o'x", "3")],
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("ca", [("ca", "1")]),
        ("us", [("us", None)]),
        ("o'x", [("o'x", "3")]),
        ("CA", []),
        ("x' OR '1'='1", []),
        (None, []),
    ],
)
def test_get_first_match(countries, value, expected):
    assert_rows(get_first_match(countries, "the.key", value), expected)


def test_filter_by_key_keeps_every_match(countries):
    assert_rows(filter_by_key(countries, "the.key", "ca"), [("ca", "1"), ("ca", "2")])


def test_latest_per_key_keeps_row_with_null_ordering_value(countries):
    assert_rows(
        latest_per_key(countries, "the.key", "value"),
        [("ca", "2"), ("us", None), ("o'x", "3")],
    )


def test_latest_per_key_deduplicates_key_only_table(countries):
    assert_rows(
        latest_per_key(countries.drop("value"), "the.key", "the.key"),
        [("ca",), ("us",), ("o'x",)],
    )


def test_lookup_keys_returns_null_for_unmatched_keys(spark):
    table_df = make_df(spark, "k string, v int", [("a", 1), ("b", 2)])
    requests_df = make_df(
        spark, "k string, n int", [("a", 1), ("a", 2), ("z", 3), (None, 4)]
    )
    assert_rows(
        lookup_keys(table_df, requests_df, "k"),
        [("a", 1, 1), ("a", 2, 1), ("z", 3, None), (None, 4, None)],
    )


def test_upsert_replaces_whole_rows_or_merges_columns(spark, either_join):
    base_df = make_df(
        spark, "k string, a int, b int", [("kept", 1, 1), ("hit", 2, 2), (None, 3, 3)]
    )
    updates_df = make_df(
        spark,
        "k string, a int, b int",
        [("hit", 10, None), ("new", 20, 20), (None, None, None)],
    )
    assert_rows(
        upsert_by_key(base_df, updates_df, "k"), [("kept", 1, 1), *updates_df.collect()]
    )
    merged_df = upsert_by_key(
        base_df,
        updates_df,
        "k",
        lambda old, new: {"a": coalesce(old["a"], lit(0)) + new["a"]},
    )
    assert_rows(
        merged_df, [("kept", 1, 1), ("hit", 12, 2), ("new", 20, None), (None, None, 3)]
    )


def test_small_upsert_does_not_shuffle_unchanged_rows(spark):
    base_df = spark.range(0, 90, 1, 3).withColumn("v", lit(0))
    merged_df = upsert_by_key(base_df, make_df(spark, "id long, v int", [(7, 1)]), "id")
    unchanged_df = merged_df.withColumn("task", spark_partition_id()).where("v = 0")
    assert_rows(
        unchanged_df, [(row_id, 0, row_id // 30) for row_id in range(90) if row_id != 7]
    )


@pytest.mark.parametrize("count", [0, 4, 7])
def test_spool_to_dataframe_preserves_all_rows(spark, monkeypatch, count):
    monkeypatch.setattr(execution, "ROWS_PER_SPOOL", 2)
    assert_rows(
        execution.spool_to_dataframe(
            spark, zip(range(count)), pa.schema({"id": pa.int64()})
        ),
        spark.range(count),
    )


def test_snapshot_comparison(spark):
    ddl = "name string, version string, csum string"
    compare_cols = ["version", "csum"]
    common = [("same", "1", "a"), ("dup", "1", "e"), ("null", "1", None)]
    changed = [("edited", "1", "b2"), ("bumped", "2", "c"), ("new", "1", "d")]
    previous_df = make_df(
        spark,
        ddl,
        [
            *common,
            common[0],
            ("edited", "1", "b"),
            ("bumped", "1", "c"),
            ("gone", "1", "g"),
        ],
    )
    current_df = make_df(
        spark, ddl, [*common, *changed, ("dup", "1", "e2"), (None, "1", "f")]
    )
    assert_rows(
        find_changed_rows(current_df, previous_df, "name", compare_cols),
        [*changed, ("null", "1", None)],
    )
    assert_rows(
        find_unchanged_rows(current_df, previous_df, "name", compare_cols),
        [("same", "1", "a", 2), ("dup", "1", "e", 1)],
    )


def test_expand_references_follows_one_hop_and_union_keys_deduplicates(
    spark, either_join
):
    rows = [
        ("a", ["b", "c"], True),
        ("b", ["c"], True),
        ("c", ["d"], True),
        ("e", ["f"], False),
        ("g", None, True),
    ]
    seed_df = make_df(spark, "name string", "abeg")
    table_df = make_df(spark, "name string, needs array<string>, go boolean", rows)
    expanded_df = expand_references(seed_df, table_df, "name", "needs", col("go"))
    assert_rows(expanded_df, [("a", "c"), ("b", "c")])
    assert_rows(
        union_keys(seed_df, expanded_df.selectExpr("dependency AS name")),
        map(tuple, "abceg"),
    )


@pytest.mark.parametrize(
    ("status", "changed", "processed", "triggered"),
    [
        (None, "PENDING, ", " ", "PROCESSING,id"),
        ("PENDING,", "PENDING,PENDING,", "PENDING,", "PROCESSING,id"),
        ("PENDING, ", "PENDING,PENDING, ", "PENDING, ", "PROCESSING, ,id"),
        (
            "PROCESSING,a_Wxyz",
            "PENDING,PROCESSING,a_Wxyz",
            "a_Wxyz",
            "PROCESSING,PROCESSING,a_Wxyz,id",
        ),
    ],
)
def test_status_transitions(spark, status, changed, processed, triggered):
    old_status = lit(status).cast("string")
    result_df = spark.range(1).select(
        S.mark_changed(old_status),
        S.mark_processed(old_status),
        S.mark_triggered(old_status, lit("id")),
    )
    assert_rows(result_df, [(changed, processed, triggered)])


def test_token_lists(spark):
    rows = [(1, "PENDING,PROCESSING, ,,a_Wxyz,😀,xPENDING"), (2, "pending"), (3, None)]
    df = make_df(spark, "k int, status string", rows)
    assert_rows(filter_by_status(df, "status", "PENDING").select("k"), [(1,)])
    assert_rows(
        extract_tokens(df, "status", S.STATE_KEYWORDS),
        [(1, 5, "a_Wxyz"), (2, 1, "pending")],
    )


@pytest.mark.parametrize(
    "max_joined_bytes", [0, 1_000, 10**6], ids=["streamed", "both", "joined"]
)
def test_fingerprint_concatenates_parts_in_order_across_blocks_and_batches(
    spark, max_joined_bytes
):
    long_parts = [(3, position, f"{position}é") for position in range(-700, 1500, 3)]
    parts = [
        (1, 2, "é"),
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 3, "c"),
        (2, 5, "aé"),
        (2, 900, "c"),
        (None, 1, None),
    ]
    parts += long_parts
    concatenated = "".join(text for _, _, text in long_parts).encode()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        df = make_df(spark, "k int, n bigint, text string", parts[::-1])
        digests_df = fingerprint(df, "k", "n", "text", max_joined_bytes)
        assert ("MapInArrow" in explain_plan(digests_df)) == (
            max_joined_bytes < len(concatenated)
        )
        assert_rows(
            digests_df,
            [
                (1, 3, 4, "bde5f5cae7cf353043b1656425156683"),
                (2, 2, 4, "bde5f5cae7cf353043b1656425156683"),
                (
                    3,
                    len(long_parts),
                    len(concatenated),
                    hashlib.md5(concatenated).hexdigest(),
                ),
                (None, 1, 0, hashlib.md5().hexdigest()),
            ],
        )


def test_fingerprint_hashes_raw_bytes_in_one_shuffle(spark):
    digests_df = fingerprint(
        make_df(spark, "k int, n int, raw binary", [(1, 2, b"\xff"), (1, 1, b"\xc3")]),
        "k",
        "n",
        "raw",
    )
    assert explain_plan(digests_df).count("Exchange") == 1
    assert_rows(digests_df, [(1, 2, 2, hashlib.md5(b"\xc3\xff").hexdigest())])


@pytest.mark.parametrize("max_joined_bytes", [0, 10**6], ids=["streamed", "joined"])
@pytest.mark.parametrize("keys", [300, 1_500])
def test_fingerprint_bounds_partition_size_as_table_grows(
    spark, monkeypatch, keys, max_joined_bytes
):
    bytes_per_task, text = 100_000, "x" * 1_000
    monkeypatch.setattr(fingerprints, "BYTES_PER_TASK", bytes_per_task, raising=False)
    df = spark.range(2 * keys).select(
        (col("id") % keys).alias("k"), "id", lit(text).alias("text")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        digests_df = fingerprint(df, "k", "id", "text", max_joined_bytes)
        result_df = execution.checkpointed(
            digests_df.withColumn("task", spark_partition_id())
        )
    checksum = hashlib.md5(2 * text.encode()).hexdigest()
    assert_rows(
        result_df.drop("task"),
        [(key, 2, 2 * len(text), checksum) for key in range(keys)],
    )
    assert (
        max(total for _, total in result_df.groupBy("task").sum("byte_count").collect())
        < 2 * bytes_per_task
    )


def test_set_fingerprint_ignores_duplicates_but_not_null_position(spark):
    def compute_checksum(rows) -> str:
        return (
            set_fingerprint(make_df(spark, "k int, a int, b int", rows), "k")
            .first()
            .csum
        )

    assert compute_checksum([(0, 1, None), (0, 2, 2)]) == compute_checksum(
        [(0, 2, 2), (0, 1, None), (0, 2, 2)]
    )
    assert compute_checksum([(0, 1, None), (0, 2, 2)]) != compute_checksum(
        [(0, None, 1), (0, 2, 2)]
    )


@pytest.mark.parametrize(
    ("rows", "buckets"), [(0, 1), (49_999, 1), (50_000, 2), (600_000, 13)]
)
def test_bucket_counts(spark, rows, buckets):
    assert bucket_count(rows) == buckets
    assert_rows(plan_buckets(spark.range(rows)), [(rows, buckets)])


def test_project_api_types_casts_columns_and_drops_null_keys(spark):
    ddl = "k string, a smallint, c bigint, d float, f decimal(10,2), g boolean, h array<int>"
    values = (1, 3_000_000_000, 0.5, Decimal("0.10"), True, [1, None])
    projected_df = project_api_types(
        make_df(spark, ddl, [("", *values), (None, *values)]), "k"
    )
    assert [
        dtype for _, dtype in projected_df.dtypes
    ] == "string bigint bigint double double boolean array<bigint>".split()
    assert_rows(projected_df, [("", 1, 3_000_000_000, 0.5, 0.1, True, [1, None])])


@pytest.mark.parametrize(
    "kind",
    ["date", "timestamp_ntz", "map<string,int>", "struct<a:int>", "array<array<int>>"],
)
def test_project_api_types_error_names_unsupported_column(spark, kind):
    with pytest.raises(UnsupportedColumn, match="'awkward'"):
        project_api_types(make_df(spark, f"k string, awkward {kind}", []), "k")


def test_stringify_rows_formats_uncommon_types(spark):
    values = Decimal(0), -0.0, b"\xff", date(2025, 3, 9), datetime(2025, 3, 9, 2, 30)
    df = make_df(
        spark, "a decimal(38,20), b double, c binary, d date, e timestamp_ntz", [values]
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_rows(
            stringify_rows(df),
            [
                (
                    "0." + "0" * 20,
                    "0.0",
                    "FF",
                    "2025-03-09",
                    "2025-03-09 02:30:00.000000",
                )
            ],
        )


def test_bloom_filter_meets_false_positive_rate_at_capacity(spark, no_broadcasts):
    word_count = presence.get_bloom_word_count(50_000)
    bloom_filter = presence.build_bloom_filter(spark.range(50_000), ["id"], word_count)
    probed_df = presence.probe_bloom_filter(
        spark.range(100_000), bloom_filter, ["id"], word_count
    )
    true_positives, false_positives = (
        probed_df.where("maybe_present")
        .selectExpr("count_if(id < 50000)", "count_if(id >= 50000)")
        .first()
    )
    assert true_positives == 50_000 and false_positives < 500
