"""Tests for queries with no SQL equivalent, checked against exact values, brute force or holdout data."""

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from statistics import fmean

import pytest

from insightmill.queries import (
    control,
    control_sql,
    dependencies,
    dependencies_sql,
    export_reports,
    export_reports_sql,
    exports,
    lookups,
    lookups_sql,
)
from insightmill.reports.forecast import forecast_demand
from insightmill.reports.runs import predict_failure_risks
from insightmill.sources.datasets import COLUMNS, read_table
from tests.support import assert_matches_sql, assert_rows, duckdb_rows, make_df

FIRST_FORECAST_DAY = date(2025, 3, 24)
TRAINING_END = datetime(2025, 3, 28)


def test_dispatch_matches_reference_sql_and_generates_valid_workflow_ids(
    spark, any_dir
):
    dispatched_df = control.dispatch_pending_insights(spark, any_dir)
    assert_matches_sql(
        dispatched_df.drop("workflow_id"), any_dir, control_sql.DISPATCH_DECISIONS
    )
    assert all(
        re.fullmatch(re.escape(row.insight) + "_[A-Za-z]{4}", row.workflow_id)
        for row in dispatched_df.collect()
    )


def test_export_preserves_rows_and_assigns_each_key_to_one_bucket(spark, any_dir):
    exported_df = exports.export_json_buckets(spark, any_dir)
    assert_matches_sql(
        exported_df.drop("bucket_count", "bucket_id"), any_dir, "FROM site_visits"
    )
    assignments = (
        exported_df.select("account_ref", "bucket_id", "bucket_count")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.account_ref for row in assignments})
    num_buckets = exported_df.count() // 50_000 + 1
    assert all(
        row.bucket_count == num_buckets and row.bucket_id in range(num_buckets)
        for row in assignments
    )


def test_large_export_uses_multiple_buckets(spark, data_root):
    exported_df = exports.export_json_buckets(spark, str(data_root / "sf0.1"))
    assignments = (
        exported_df.select("account_ref", "bucket_id", "bucket_count")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.account_ref for row in assignments})
    num_buckets = exported_df.count() // 50_000 + 1
    assert {row[1:] for row in assignments} == {
        (bucket_id, num_buckets) for bucket_id in range(num_buckets)
    } and num_buckets > 1


def test_stringify_result_rows_preserves_values(spark, any_dir):
    stringified_df = lookups.stringify_result_rows(spark, any_dir)
    assert {dtype for _, dtype in stringified_df.dtypes} == {"string"}
    plain_columns_df = stringified_df.drop(
        "score", "tags", "device", "visited_at", "received_at"
    )
    assert_matches_sql(plain_columns_df, any_dir, lookups_sql.PLAIN_COLUMNS_AS_TEXT)
    round_trip_df = stringified_df.selectExpr(
        "CAST(score AS float)",
        "from_json(tags, 'array<string>') AS tags",
        "from_json(device, 'os string, width int') AS device",
        "CAST(visited_at AS timestamp_ntz)",
    )
    assert_matches_sql(
        round_trip_df,
        any_dir,
        "SELECT score, tags, device, visited_at FROM site_visits",
    )


def test_parse_decimal_records_matches_python_decimal_parsing(spark, any_dir):
    def to_decimal(value):
        if (
            isinstance(value, bool)
            or not isinstance(value, (int, Decimal))
            or abs(value) >= 10**18
        ):
            return None
        return Decimal(value).quantize(
            Decimal("1e-20"), ROUND_HALF_UP, Context(prec=60)
        )

    expected = []
    for input_file, line_no, line_text in duckdb_rows(
        any_dir, "SELECT DISTINCT input_file, line_no, line_text FROM export_lines"
    ):
        try:
            record = json.loads(line_text, parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(record, dict):
            count, trend, spread = (
                record.get(name) for name in ("visit_count", "trend", "spread")
            )
            count = count if type(count) is int and -(2**63) <= count < 2**63 else None
            trend = (
                [to_decimal(value) for value in trend]
                if isinstance(trend, list)
                else None
            )
            high = to_decimal(spread.get("high")) if isinstance(spread, dict) else None
            expected.append(
                (
                    input_file,
                    line_no,
                    to_decimal(record.get("insight_value")),
                    count,
                    trend,
                    high,
                )
            )
    assert_rows(exports.parse_decimal_records(spark, any_dir), expected)


def test_approx_distinct_keys_within_tolerance(spark, any_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in duckdb_rows(any_dir, export_reports_sql.EXACT_KEY_COUNTS)
    }
    estimates = export_reports.approx_distinct_keys(spark, any_dir).collect()
    assert_rows([row[:2] for row in estimates], exact_counts)
    for *export_key, estimate in estimates:
        exact_count = exact_counts[tuple(export_key)]
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_size_quantiles_within_rank_tolerance(spark, any_dir):
    sizes_by_name = dict(duckdb_rows(any_dir, export_reports_sql.SORTED_ITEM_SIZES))
    results = export_reports.approx_item_sizes(spark, any_dir).collect()
    assert_rows(
        [row[:3] for row in results],
        [(name, len(sizes), sizes[-1]) for name, sizes in sizes_by_name.items()],
    )
    for name, count, _, *quantiles in results:
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = math.ceil((probability + 0.005) * count)
            assert size in sizes_by_name[name][min_rank - 1 : max_rank]


def test_approx_hot_keys_includes_all_hot_keys_and_no_cold_keys(spark, any_dir):
    exact_counts = {
        row[:2]: row[2] for row in duckdb_rows(any_dir, lookups_sql.EXACT_KEY_TRAFFIC)
    }
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row[2]
        for row in lookups.approx_hot_lookup_keys(spark, any_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_presence_has_no_false_negatives_and_few_false_positives(spark, any_dir):
    exact_presence = {
        row[:2]: row[2] for row in duckdb_rows(any_dir, lookups_sql.EXACT_KEY_PRESENCE)
    }
    results = lookups.approx_key_presence(spark, any_dir).collect()
    assert_rows([row[:2] for row in results], exact_presence)
    assert all(row.maybe_present for row in results if exact_presence[row[:2]])
    false_positive_flags = [
        row.maybe_present for row in results if not exact_presence[row[:2]]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_forecast_covers_every_known_method_and_day(spark, any_dir):
    methods = {
        name
        for name, day, _ in duckdb_rows(any_dir, lookups_sql.DAILY_DEMAND)
        if day < FIRST_FORECAST_DAY
    }
    forecast = lookups.forecast_lookup_demand(spark, any_dir).collect()
    forecast_days = [FIRST_FORECAST_DAY + timedelta(offset) for offset in range(7)]
    assert_rows(
        [row[:2] for row in forecast],
        [(method, day) for method in methods for day in forecast_days],
    )
    assert all(0 <= row.expected_requests < math.inf for row in forecast)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, size):
    dataset_dir = str(data_root / size)
    demand = defaultdict(
        int,
        {row[:2]: row[2] for row in duckdb_rows(dataset_dir, lookups_sql.DAILY_DEMAND)},
    )
    forecast = lookups.forecast_lookup_demand(spark, dataset_dir).collect()
    model_sse = sum(
        (predicted - demand[method, day]) ** 2 for method, day, predicted in forecast
    )
    baseline_sse = sum(
        (demand[method, day - timedelta(7)] - demand[method, day]) ** 2
        for method, day, _ in forecast
    )
    assert model_sse < baseline_sse


def test_forecast_learns_weekly_seasonality_per_method_and_ignores_future_data(spark):
    def make_requests(num_days: int):
        dates = [datetime(2025, 3, 3) + timedelta(offset) for offset in range(num_days)]
        calls = [
            ("weekend" if day.weekday() > 4 else "weekday", day)
            for day in dates
            for _ in range(100)
        ]
        calls.append(("weekday", datetime(2025, 2, 1)))
        return make_df(
            spark,
            COLUMNS["lookup_requests"],
            [(i, method, None, None, ts, ts) for i, (method, ts) in enumerate(calls)],
        )

    forecast = forecast_demand(make_requests(21), FIRST_FORECAST_DAY).collect()
    for method, day, predicted in forecast:
        assert predicted == pytest.approx(
            100 * ((method == "weekend") == (day.weekday() > 4)), abs=3
        )
    assert_rows(forecast_demand(make_requests(25), FIRST_FORECAST_DAY), forecast)


def test_forecast_uses_full_training_history(spark):
    days = [datetime(2025, 3, 23) - timedelta(days_ago) for days_ago in range(400)]
    calls = [("busy", day) for day in days[:7] for _ in range(2_000)] + [
        ("steady", day) for day in days[:21]
    ] * 2
    calls += [("paused", day) for day in days[7:21]] + [("ancient", days[-1])]
    requests_df = make_df(
        spark,
        COLUMNS["lookup_requests"],
        [(i, method, None, None, ts, ts) for i, (method, ts) in enumerate(calls)],
    )
    weekly_totals = dict(
        forecast_demand(requests_df, FIRST_FORECAST_DAY)
        .groupBy("method_name")
        .sum()
        .collect()
    )
    assert weekly_totals["busy"] == pytest.approx(14_000, rel=0.01) and weekly_totals[
        "steady"
    ] == pytest.approx(14, rel=0.01)
    assert 0 < weekly_totals["ancient"] < 1 < weekly_totals["paused"] < 7


def test_failure_risk_is_predicted_for_every_holdout_statement(spark, any_dir):
    holdout_keys = [
        row[:2]
        for row in duckdb_rows(any_dir, dependencies_sql.STATEMENT_OUTCOMES)
        if row[2] >= TRAINING_END
    ]
    risks = dependencies.predict_run_failure(spark, any_dir).collect()
    assert_rows([row[:2] for row in risks], holdout_keys)
    assert all(0 < row.failure_risk < 1 for row in risks)


def test_failure_risk_beats_base_rate_brier_score(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    outcomes = duckdb_rows(dataset_dir, dependencies_sql.STATEMENT_OUTCOMES)
    labels = {notice_id: outcome for notice_id, _, _, outcome in outcomes}
    base_rate = fmean(
        outcome for _, _, timestamp, outcome in outcomes if timestamp < TRAINING_END
    )
    risks = dependencies.predict_run_failure(spark, dataset_dir).collect()
    brier_score = fmean(
        (row.failure_risk - labels[row.notice_id]) ** 2 for row in risks
    )
    assert brier_score <= 0.9 * fmean(
        (base_rate - labels[row.notice_id]) ** 2 for row in risks
    )


def test_failure_risk_has_no_label_leakage_from_own_or_simultaneous_outcomes(
    spark, odd_dir
):
    notices_df = read_table(spark, odd_dir, "run_notices")
    cutoff = "TIMESTAMP_NTZ '2025-03-29'"
    flip_expr = "CASE subject WHEN 'FAILURE' THEN 'SUCCEEDED' WHEN 'SUCCEEDED' THEN 'FAILURE' END"
    flipped_df = notices_df.selectExpr(
        "* EXCEPT (subject)",
        f"IF(published_at < {cutoff}, subject, {flip_expr}) AS subject",
    )
    up_to_cutoff_df = notices_df.where(f"published_at <= {cutoff}")
    original_risks_df, flipped_risks_df = (
        predict_failure_risks(df, TRAINING_END).join(
            up_to_cutoff_df, "notice_id", "left_semi"
        )
        for df in (notices_df, flipped_df)
    )
    assert not notices_df.where(f"published_at = {cutoff}").isEmpty()
    assert_rows(flipped_risks_df, original_risks_df)
