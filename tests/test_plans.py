"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from insightmill.queries import control, definitions, export_reports, lookups, tables
from tests.support import explain_plan


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (definitions.normalize_configs, 0),
        (control.extract_workflow_ids, 0),
        (lookups.stringify_result_rows, 0),
        (lookups.project_api_types, 0),
        (definitions.validate_definitions, 1),
        (control.latest_status_writes, 1),
        (export_reports.diff_latest_exports, 1),
        (export_reports.item_history, 2),
        (definitions.replay_hourly_detection, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_budget(spark, data_dir, query, shuffles):
    plan = explain_plan(query(spark, data_dir))
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (lookups.filter_by_key, "EqualTo(product,builder's kit)"),
        (control.pending_insights, "StringContains(status,PENDING)"),
        (tables.run_parameterized_sql, "EqualTo(c_mktsegment,BUILDING)"),
        (tables.run_parameterized_sql, "LessThan(o_orderdate,2000-01-01"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, query, pushed):
    assert pushed in explain_plan(query(spark, data_dir), "formatted")


@pytest.mark.parametrize(
    "query",
    [lookups.keyed_store_usage, definitions.orphaned_state],
    ids=lambda q: q.__name__,
)
def test_count_queries_prune_text_columns(spark, data_dir, query):
    scans = columns_read(explain_plan(query(spark, data_dir), "formatted"))
    assert scans and not any({"line_text", "arguments"} & columns for columns in scans)


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, no_broadcasts):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        explain_plan(lookups.top_missed_keys(spark, data_dir)),
    )
