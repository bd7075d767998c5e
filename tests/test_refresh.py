import json
import os
import re
import subprocess
import sys

import pytest

import insightmill
from insightmill.plans import build_log, control, detection
from insightmill.plans.build import BuildError, Definition, build_insight, run_workflow
from insightmill.plans.build_log import BuildLog
from insightmill.plans.item_store import ItemStore
from tests.support import (
    assert_rows,
    data_files,
    make_definition,
    make_df,
    make_listing,
)


def collect_outcomes(report) -> dict[str, str]:
    return {row.insight_name: row.outcome for row in report.collect()}


def completed(workspace) -> dict[str, int]:
    return {
        row.insight_name: row.completed_builds
        for row in BuildLog(workspace).completed().collect()
    }


def collect_statuses(workspace) -> dict[str, str]:
    return dict(workspace.scan_table(control.STATUS).collect())


def test_a_long_log_is_summarised_from_its_digest(workspace, monkeypatch):
    monkeypatch.setattr(build_log, "FILES_PER_DIGEST", 2)
    for number in range(7):
        log = BuildLog(workspace)
        log.condense()
        log.record(
            "rare" if number == 0 else "often",
            "built" if number < 3 else "failed",
            csum=str(number),
        )
    summary = (
        BuildLog(workspace).summary().select("insight_name", "last.*", "built.csum")
    )
    assert_rows(summary, [("rare", "built", "0", "0"), ("often", "failed", "6", "2")])
    assert len(summary.inputFiles()) <= 3 and BuildLog(workspace).entries().count() == 7


def test_a_failed_load_leaves_the_insights_table_as_it_was(workspace):
    build_insight(
        workspace, Definition("t", "SELECT 'old'", "k varchar(9)", keyed=True, key="k")
    )
    before = data_files(workspace.root)
    with pytest.raises(BuildError, match="insight_key"):
        build_insight(
            workspace,
            Definition("t", "SELECT 'new'", "renamed string", keyed=True, key="k"),
        )
    with pytest.raises(BuildError, match="taken by a table that is no insight"):
        build_insight(workspace, Definition("t_json", "SELECT 1", "n int"))
    assert_rows(
        workspace.run_sql(
            "SELECT * FROM t JOIN t_json USING (k) JOIN t__keyed USING (k)"
        ),
        [("old",)],
    )
    assert data_files(workspace.root) == before and completed(workspace) == {}


def test_a_reader_survives_rebuilds_by_handles_that_never_saw_it(workspace):
    def build(handle, value: int) -> None:
        build_insight(
            handle, Definition("t", f"SELECT {value}", "n int", keyed=True, key="n")
        )

    build(workspace, 1)
    begun = workspace.scan_table("t"), ItemStore(workspace).items().rows.selectExpr(
        "int(item_key)"
    )
    for value in (2, 3):
        build(workspace.reopened(), value)
    assert [rows.collect() for rows in begun] == [[(1,)], [(1,)]]


def test_an_export_never_replaces_an_insight(workspace):
    build_insight(workspace, Definition("t_json", "SELECT 1", "n int"))
    with pytest.raises(BuildError, match="would replace the insight"):
        build_insight(
            workspace, Definition("t", "SELECT 'x'", "k string", keyed=True, key="k")
        )


def test_a_workflow_takes_its_insight_out_of_processing(spark, workspace):
    rows = [("t", "PENDING,t_Wxyz"), ("other", "PROCESSING,x")]
    control.import_state(workspace, statuses=make_df(spark, "a string, b string", rows))
    run_workflow(workspace, Definition("t", "SELECT 1", "n int"))
    after = collect_statuses(workspace)
    assert re.fullmatch("t_Wxyz,t_[A-Za-z]{4}", after.pop("t"))
    assert after == {"other": "PROCESSING,x"} and completed(workspace) == {"t": 1}


def test_marking_one_insight_rewrites_one_shard(spark, workspace):
    control.import_state(workspace, statuses=spark.range(200).selectExpr("id", "'x'"))
    before = data_files(workspace.home(control.STATUS))
    control.mark(workspace, spark.sql("SELECT '7'"), control.STATUS_RULES["changed"])
    workspace.discard_leftovers(control.STATUS)
    assert (
        len(before) > 4
        and len(before - data_files(workspace.home(control.STATUS))) == 1
    )
    assert collect_statuses(workspace) == {
        str(number): "x" for number in range(200)
    } | {"7": "PENDING,x"}


def test_a_second_detection_pass_marks_nothing(spark, workspace):
    control.import_state(
        workspace,
        statuses=make_df(
            spark, "a string, b string", [("a", "a_Wxyz"), ("other", None)]
        ),
    )
    folder = make_listing(
        spark,
        make_definition("a"),
        make_definition("b"),
        make_definition("unversioned", version=None),
    )
    assert detection.detect_changes(workspace, folder).count() == 2
    assert detection.detect_changes(workspace, folder).count() == 0
    assert collect_statuses(workspace) == {
        "a": "PENDING,a_Wxyz",
        "b": "PENDING, ",
        "other": None,
    }


def test_changes_are_found_again_if_their_marks_were_not_stored(
    spark, workspace, monkeypatch
):
    def refuse(*_):
        raise OSError("storage is down")

    folder = make_listing(spark, make_definition("a"))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(control, "mark", refuse)
        detection.detect_changes(workspace, folder)
    assert detection.detect_changes(workspace, folder).count() == 1
