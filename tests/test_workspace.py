import shutil
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from insightmill.plans.changed_days import refresh_days
from insightmill.sources import files, shards
from insightmill.sources import workspace as workspaces
from insightmill.sources.batches import BatchTable
from insightmill.sources.layouts import Layout
from insightmill.sources.shards import ShardedTable
from insightmill.sources.workspace import Change, Workspace
from tests.support import (
    assert_rows,
    data_files,
    make_df,
    local,
    explain_plan,
    settings,
)

WRITE_FAILURE_SQL = (
    "SELECT IF(id = 7, raise_error('broken'), id) FROM range(0, 8, 1, 4)"
)


def test_columns_bind_by_position(workspace):
    workspace.create_table("t", "a string, b decimal(4,1)")
    assert workspace.insert_select("t", "SELECT 1 AS b, -1.25 AS a;") == 1
    assert not workspace.create_table("t", "other int")
    workspace.insert_select("t", "WITH c AS (SELECT 'x', NULL) SELECT * FROM c")
    assert_rows(workspace.scan_table("t"), [("1", Decimal("-1.3")), ("x", None)])
    assert {path.suffix for path in data_files(workspace.home("t"))} == {".orc"}


@pytest.mark.parametrize(
    "query",
    [
        "SELECT 1, 2",
        "SELECT '1'",
        "SELECT 3000000000",
        "SELECT nothing",
        WRITE_FAILURE_SQL,
    ],
)
def test_a_query_that_fails_or_does_not_fit_changes_nothing(workspace, query):
    workspace.refresh_table("t", "n int", "SELECT 5")
    before = data_files(workspace.root)
    for write in (
        lambda: workspace.insert_select("t", query),
        lambda: workspace.refresh_table("t", "n int", query),
    ):
        with pytest.raises(PySparkException):
            write()
    assert_rows(workspace.scan_table("t"), [(5,)])
    assert data_files(workspace.root) == before and not workspace.leftovers("t")
    assert [row.tableName for row in workspace.run_sql("SHOW TABLES").collect()] == [
        "t"
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE t",
        "INSERT INTO t SELECT 6",
        "WITH c AS (SELECT 6) INSERT INTO t TABLE c",
    ],
)
def test_only_queries_are_run_as_queries(workspace, statement):
    workspace.refresh_table("t", "n int", "SELECT 5")
    with pytest.raises(AnalysisException):
        workspace.refresh_table("other", "n int", statement)
    assert_rows(workspace.scan_table("t"), [(5,)])


def test_a_parameter_is_a_value_and_the_current_database_is_restored(spark, workspace):
    assert (
        workspace.run_sql("SELECT :v", {"v": "x' OR '1'='1"}).first()[0]
        == "x' OR '1'='1"
    )
    assert spark.catalog.currentDatabase() == "default"


def test_old_rows_stay_readable_until_the_new_ones_are_published(spark, workspace):
    workspace.refresh_table("t", "n int", "SELECT 1")
    workspace.publish_view("v", "SELECT n + 10 AS n FROM t")
    old_files = data_files(workspace.home("t"))
    with Change(workspace) as change:
        change.write("t", workspace.query("SELECT n + 1 FROM t"), ddl="n int")
        assert_rows(workspace.scan_table("v"), [(11,)])
    assert_rows(workspace.scan_table("v"), [(12,)])
    assert workspace.discard_leftovers("t") == [] and old_files.isdisjoint(
        data_files(workspace.home("t"))
    )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(partition_by="p"), Layout(bucket_by="p", buckets=2)]
)
def test_a_reader_beside_a_writer_gets_the_old_rows_or_the_new(
    spark, workspace, layout, monkeypatch
):
    def publish(value: int) -> None:
        workspace.replace_table(
            "t", make_df(spark, "n int, p int", [(value, 1)]), layout
        )

    reader = workspace.separate_reader()
    publish(1)
    begun = reader.scan_table("t")
    first_files = data_files(workspace.home("t"))
    assert_rows(reader.run_sql("TABLE t"), [(1, 1)])
    publish(2)
    publish(3)
    assert_rows(begun, [(1, 1)])
    assert_rows(reader.scan_table("t"), [(3, 1)])
    assert_rows(reader.run_sql("TABLE t"), [(3, 1)])

    monkeypatch.setattr(workspaces, "GRACE_SECONDS", 0)
    with settings(spark, {workspaces.GRACE_SETTING: "inf"}):
        publish(4)
    assert_rows(begun, [(1, 1)])
    publish(5)
    assert first_files.isdisjoint(data_files(workspace.home("t")))


def test_an_export_may_have_more_buckets_than_the_session_allowed(spark, workspace):
    with settings(spark, {"spark.sql.sources.bucketing.maxBuckets": "2"}):
        assert (
            workspace.replace_table(
                "t", spark.range(9), Layout(bucket_by="id", buckets=3)
            )
            == 9
        )


def test_promotion_keeps_the_schema(spark, workspace):
    workspace.refresh_table("t", "name string, size bigint", "SELECT 'old', 1")
    workspace.promote_snapshot("t", spark.sql("SELECT 'new' AS a, 2 AS b"))
    assert workspace.scan_table("t").dtypes == [("name", "string"), ("size", "bigint")]
    assert_rows(workspace.scan_table("t"), [("new", 2)])


@pytest.mark.parametrize("name", ["../t", "a b", "a.b", "`", "", "é"])
def test_unsafe_names_are_refused(workspace, name):
    with pytest.raises(ValueError, match="not a valid name"):
        workspace.create_table(name, "n int")


def test_a_table_cannot_take_the_name_of_something_else(workspace, data_dir):
    workspace.attach("nation", f"{data_dir}/nation.parquet")
    workspace.create_table("mine", "n int")
    for name in ("nation", "MINE"):
        with pytest.raises(ValueError, match="taken"):
            workspace.refresh_table(name, "n int", "SELECT 1")


def test_a_source_replaces_only_another_source(workspace, data_dir):
    workspace.run_sql("CREATE TABLE managed USING orc AS SELECT 1 AS n")
    with pytest.raises(ValueError, match="taken"):
        workspace.attach("managed", f"{data_dir}/nation.parquet")
    for table in ("nation", "region"):
        workspace.attach("source", f"{data_dir}/{table}.parquet")
    assert (
        workspace.scan_table("source").columns[0] == "r_regionkey"
        and workspace.scan_table("managed").count() == 1
    )


def test_a_database_belongs_to_one_folder(spark, workspace, tmp_path):
    with pytest.raises(ValueError, match="already belongs"):
        Workspace(spark, str(tmp_path), workspace.database)


def test_partitions_are_replaced_one_by_one(spark, workspace):
    layout = Layout(partition_by="p")
    workspace.replace_partitions(
        "t", make_df(spark, "v string, p int", [("a", 1), ("b", 2), ("c", 3)]), layout
    )
    kept = {
        path for path in data_files(workspace.home("t")) if path.parent.name == "p=1"
    }
    workspace.replace_partitions(
        "t",
        make_df(spark, "v string, p int", [("B", 2), ("d", -4)]),
        layout,
        emptied=[3],
    )
    assert_rows(workspace.scan_table("t"), [("a", 1), ("B", 2), ("d", -4)])
    workspace.discard_leftovers("t")
    assert (
        kept < data_files(workspace.home("t"))
        and len(data_files(workspace.home("t"))) == 3
    )


def test_batches_are_appended_once_and_merged_as_they_pile_up(spark, workspace):
    table = BatchTable(workspace, "t", "id bigint", max_batches=3)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 5):
        table.append(spark.range(10 * batch_id, 10 * batch_id + 10), batch_id)
    assert_rows(table.rows(), spark.range(60))
    assert len(workspace.version("t").folders) <= 3


def test_a_batch_is_appended_without_a_shuffle(spark, workspace):
    BatchTable(workspace, "t", "id bigint").append(spark.range(0, 40, 1, 4), 0)
    assert len(data_files(workspace.home("t"))) == 4
    assert "Exchange" not in explain_plan(
        workspace.version("t").layout.distribute(workspace.scan_table("t"))
    )


def test_an_update_touches_only_its_shard_and_shards_multiply_as_they_fill(
    spark, workspace, monkeypatch
):
    table = ShardedTable(workspace, "t", "id bigint", ["id"])
    table.replace(spark.range(100))

    def add(value: int) -> dict[str, str]:
        table.update(
            spark.range(value, value + 1), lambda stored, new: stored.union(new.rows)
        )
        return workspace.version("t").partitions

    assert len(workspace.version("t").partitions.items() - add(100).items()) == 1
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 12)
    assert len(add(101)) > 2 * shards.INITIAL_SHARDS
    assert_rows(table.read(), spark.range(102))


def test_another_application_finds_the_tables_and_removes_nothing(
    spark, workspace, tmp_path
):
    workspace.refresh_table("t", "n int", "SELECT 1")
    workspace.replace_partitions(
        "parts",
        make_df(spark, "v int, p int", [(1, 2), (7, 3)]),
        Layout(partition_by="p"),
    )
    shutil.copytree(local(workspace.root), tmp_path / "it's a copy")

    other = Workspace(
        spark, str(tmp_path / "it's a copy"), f"{workspace.database}_copy"
    )
    assert_rows(other.run_sql("SELECT * FROM t JOIN parts ON n = v"), [(1, 1, 2)])
    inherited = data_files(other.home("t"))
    other.refresh_table("t", "n int", "SELECT 2")
    assert_rows(other.scan_table("t"), [(2,)])
    assert len(other.discard_leftovers("t")) == 2 and inherited < data_files(
        other.home("t")
    )
    other.replace_partitions(
        "parts", make_df(spark, "v int, p int", [(9, 3)]), Layout(partition_by="p")
    )
    assert [
        local(path).name for path in other.discard_leftovers("parts") if "=" in path
    ] == ["p=3"]


def test_a_switch_that_was_cut_off_is_undone(spark, workspace, monkeypatch):
    def die(*_):
        raise KeyboardInterrupt

    workspace.refresh_table("t", "n int", "SELECT 1")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "rename", die)
        workspace.refresh_table("t", "a string, b string", "SELECT 'a', 'b'")

    reader = Workspace(spark, workspace.root, workspace.database, read_only=True)
    assert reader.version("t").row_count == 1 and reader.scan_table("t").collect() == [
        (1,)
    ]
    with pytest.raises(PermissionError):
        reader.refresh_table("t", "n int", "SELECT 2")

    reopened = workspace.reopened()
    assert reopened.version("t").row_count == 1
    assert_rows(reopened.scan_table("t"), [(1,)])
    reopened.refresh_table("t", "n int", "SELECT 3")
    assert_rows(reopened.scan_table("t"), [(3,)])


def test_an_outdated_handle_destroys_nothing(workspace):
    assert workspace.version("t") is None
    workspace.reopened().refresh_table("t", "n int", "SELECT 1")
    assert not workspace.create_table("t", "n int")
    workspace.reopened().refresh_table("t", "n int", "SELECT n + 1 FROM t")
    assert workspace.discard_leftovers("t") == []
    workspace.refresh_table("t", "n int", "SELECT n + 1 FROM t")
    assert_rows(workspace.scan_table("t"), [(3,)])


def test_only_changed_days_are_rewritten(spark, workspace):
    first, second, third, fourth = (date(2025, 3, day) for day in (1, 2, 3, 4))

    def refresh(rows):
        source = make_df(spark, "day date, id int", rows)
        return refresh_days(
            workspace,
            "daily",
            source,
            "day",
            lambda part: part.distinct().groupBy("day").sum("id"),
        )

    assert refresh([(first, 1), (second, 2), (third, 3), (None, 9)]) == [
        first,
        second,
        third,
    ]
    untouched = {
        path
        for path in data_files(workspace.home("daily"))
        if path.parent.name == f"day={first}"
    }
    later = [(first, 1), (first, 1), (second, 5), (fourth, 4)]
    assert refresh(later) == [second, third, fourth]
    assert refresh(later) == []
    assert_rows(workspace.scan_table("daily"), [(1, first), (5, second), (4, fourth)])
    assert untouched < data_files(workspace.home("daily"))


def test_a_given_path_is_never_removed_or_replaced(spark, tmp_path):
    precious = tmp_path / "precious"
    precious.write_text("keep")
    assert not files.discard(spark, str(precious))
    assert not files.discard(spark, files.allocate_path(str(tmp_path), "x") + "/..")
    with pytest.raises(Exception, match="already exists"):
        files.write_new(spark, str(precious), b"lost")
    assert precious.read_text() == "keep"


def test_names_are_listed_as_they_are_spelled(spark, tmp_path):
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = sorted(["a b%20#é😀", "two\nlines", "_hidden", "c, d", "e\\f?", "p=1"])
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, str(tmp_path)) == names


def test_scratch_space_is_in_the_shared_folder(spark, workspace):
    assert local(workspace.root).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_a_cluster_must_name_its_shared_folder(master):
    unconfigured = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.shared_folder(unconfigured)
