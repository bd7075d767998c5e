"""Views are stored with the workspace, so they outlive the catalog that they were made in."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.errors import AnalysisException

import insightmill
from tests.support import assert_rows


def test_a_view_over_a_source_appears_once_that_is_attached(spark, workspace, data_dir):
    workspace.attach("nation", f"{data_dir}/nation.parquet")
    workspace.publish_view("nations", "SELECT count(*) AS n FROM nation")
    reader = workspace.separate_reader()
    assert not reader.in_catalog("nations")
    reader.attach("nation", f"{data_dir}/nation.parquet")
    assert_rows(spark.table(reader.qualified("nations")), [(25,)])


def test_a_view_that_is_refused_replaces_nothing(workspace):
    workspace.create_table("t", "n int")
    workspace.publish_view("v", "SELECT 1 AS n")
    for name, query in (
        ("v", "SELECT nothing"),
        ("v", "DROP TABLE t"),
        ("t", "SELECT 1 AS n"),
    ):
        with pytest.raises(AnalysisException):
            workspace.publish_view(name, query)
    with pytest.raises(PermissionError):
        workspace.separate_reader().publish_view("v", "SELECT 2 AS n")
    assert_rows(workspace.separate_reader().saved_queries(), [("v", "SELECT 1 AS n")])


def test_a_dropped_table_is_gone_for_all_and_its_name_is_free(workspace):
    workspace.refresh_table("t", "n int", "SELECT 1")
    reader = workspace.separate_reader()
    workspace.drop_table("t")
    assert (
        workspace.discard_leftovers("t") == [] and workspace.stored_tables().isEmpty()
    )
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        reader.run_sql("TABLE t")
    workspace.reopened().refresh_table("t", "k string", "SELECT 'x'")
    assert_rows(reader.run_sql("TABLE t"), [("x",)])
