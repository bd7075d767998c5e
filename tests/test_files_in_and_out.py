"""Tests for reading and writing definition directories, JSON exports and CSV results."""

import csv
import gzip
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from insightmill.plans.item_store import ItemStore
from insightmill.plans.keyed_tables import (
    CorruptExportError,
    export_json_buckets,
    load_keyed_table,
)
from insightmill.plans.lookups import find_item
from insightmill.sources import files, folders, task_files
from insightmill.sources.bundles import scan_bundles, scan_files
from insightmill.sources.folders import list_tree, write_files
from insightmill.sources.json_lines import scan_json_lines
from insightmill.sources.layouts import bucket_of_file
from insightmill.sources.results import export_results, read_results
from insightmill.sources.workspace import Change, Workspace, parse_columns
from tests.support import (
    assert_rows,
    data_files,
    make_df,
    explain_plan,
    settings,
    write_tree,
)

ROW_DDL = """text string, money decimal(38,20), ratio double, at timestamp_ntz, raw binary, tags array<string>,
    device struct<os: string, seen: timestamp_ntz>"""
TEXTS = st.none() | st.text(
    st.sampled_from(list("a \t\r\n\"',\\N#\x00\ufeff\u2028é😀")), max_size=5
)
TIMES = st.none() | st.datetimes(datetime(1600, 1, 1))
ROWS = st.lists(
    st.tuples(
        TEXTS,
        st.none()
        | st.integers(-(10**27), 10**27).map(
            lambda unscaled: Decimal(unscaled).scaleb(-20)
        ),
        st.none() | st.floats(),
        TIMES,
        st.none() | st.binary(max_size=3),
        st.none() | st.lists(TEXTS, max_size=3),
        st.none() | st.tuples(TEXTS, TIMES),
    ),
    min_size=40,
    max_size=60,
)
few_examples = hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=["generate"],
    suppress_health_check=HealthCheck,
)


@few_examples
@given(ROWS)
def test_json_export_round_trip_preserves_values(spark, rows):
    workspace = Workspace.scratch(spark)
    df = make_df(
        spark, f"k string, {ROW_DDL}", [(f" {i}", *row) for i, row in enumerate(rows)]
    )
    with Change(workspace) as change:
        export_json_buckets(change, df, "t", "k", 3)
        load_keyed_table(change, change.folder("t_json"), "t", "k", df.schema)
    assert_rows(workspace.scan_table("t_json"), df)
    assert_rows(workspace.scan_table("t__keyed"), df)


@few_examples
@given(ROWS)
def test_csv_results_round_trip_preserves_values(spark, rows):
    root = files.scratch_path(spark, "results")
    df = make_df(spark, ROW_DDL, rows)
    export_results(df, root, "q", datetime(2025, 3, 9, 2, 30))
    assert_rows(
        read_results(spark, root, "q", df.schema),
        [("q/2025-03-09/02", *row) for row in rows],
    )


def test_single_column_result_preserves_nulls_and_blanks(spark, tmp_path):
    rows = [(None,), ("",), (" ",), ("\t",), ("text",), (None,)]
    df = make_df(spark, "text string", rows)
    export_results(df, str(tmp_path), "q", datetime(2025, 3, 9))
    assert_rows(read_results(spark, str(tmp_path), "q", df.schema).drop("folder"), rows)


def test_exported_results_are_standard_csv(spark, tmp_path):
    df = make_df(
        spark, "a string, b array<int>", [('say "hi",\nbye', [1, 2])]
    ).coalesce(1)
    (csv_path,) = data_files(
        export_results(df, str(tmp_path), "q", datetime(2025, 3, 9))
    )
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["a", "b"], ['say "hi",\nbye', "[1,2]"]]


def test_export_writes_one_file_per_bucket_and_overwrites_previous_export(
    spark, workspace
):
    for num_buckets in (5, 3):
        with Change(workspace) as change:
            export_json_buckets(
                change,
                spark.range(0, 100, 1, 4),
                "t",
                "id",
                num_buckets,
                split_buckets=False,
            )
    workspace.discard_leftovers("t_json")
    exported = data_files(workspace.home("t_json"))
    assert (
        len(exported) == 3
        and sum(
            len(gzip.decompress(file.read_bytes()).splitlines()) for file in exported
        )
        == 100
    )


def test_skewed_bucket_is_split_across_tasks(spark, workspace):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "md5(CAST(id AS string)) AS v"
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ), Change(workspace) as change:
        export_json_buckets(change, df, "t", "k", 12)
    hot_rows = (
        workspace.scan_table("t_json")
        .where("k = -1")
        .select(bucket_of_file(), "_metadata.file_name")
        .collect()
    )
    assert (
        len(hot_rows) == 20_000
        and len({row[0] for row in hot_rows}) == 1
        and len(set(hot_rows)) > 2
    )


def test_load_deduplicates_by_key_and_records_all_rejects(spark, workspace, tmp_path):
    # Some of these lines are deliberately malformed.
    lines = [
        '{"k":"ca","v":0.2}',
        '{"k":"ca","v":0.1,"w":1}',
        '{"k":" ca ","v":1}',
        '{"k":7}',
        '{"k":',
        "{}",
    ]
    (tmp_path / "a.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    def load(**options):
        with Change(workspace) as change:
            schema = parse_columns("k string, v decimal(38,20), w int")
            return load_keyed_table(
                change, str(tmp_path), "t", "k", schema, order=["v"], **options
            )

    assert load(numeric_keys=True) == (3, 2)
    assert load() == (2, 3)
    assert_rows(
        workspace.scan_table("t__keyed"),
        [("ca", Decimal("0.2"), None), (" ca ", 1, None)],
    )
    reasons = [row.reason for row in workspace.scan_table("t__rejects").collect()]
    assert sorted(reasons) == ["bad_json", "non_string_key", "short_line"]
    plan = explain_plan(find_item(ItemStore(workspace), "t", "ca"), "formatted")
    assert (
        "EqualTo(address,ca/t/" in plan and "SelectedBucketsCount: 1 out of 8" in plan
    )

    (tmp_path / "_b.gz").write_bytes(gzip.compress(b'{"k":"new"}\n' * 9)[:-5])
    with pytest.raises(CorruptExportError, match="_b.gz: EOFError") as exc_info:
        load()
    assert exc_info.value.files.count() == 1
    assert_rows(workspace.scan_table("t__keyed").select("k"), [("ca",), (" ca ",)])


def test_lines_split_only_on_line_feeds_and_are_numbered_per_file(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, text in {"a.gz": "one\r\n\nt\rwo\n", "deep/b.gz": "é"}.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
    lines_df = scan_json_lines(spark, str(tmp_path)).selectExpr(
        "right(input_file, 4)", "line_no", "line_text"
    )
    assert "Exchange" not in explain_plan(lines_df)
    assert_rows(
        lines_df,
        [("a.gz", 1, "one\r"), ("a.gz", 2, ""), ("a.gz", 3, "t\rwo"), ("b.gz", 1, "é")],
    )


def test_reads_hidden_and_unusually_named_files(spark, tmp_path):
    names = (
        "_p.gz",
        ".p.gz",
        "_dir/.deep/p",
        "a b%20#é*[x].gz",
        "p._COPYING_",
        ".lone.crc",
        "zipped.json",
    )
    extra_files = {"_SUCCESS": b"", "._p.gz.crc": b"crc", "none.gz": gzip.compress(b"")}
    extra_files["plain.json"] = "\ufeffplain.json".encode()
    root = write_tree(
        tmp_path,
        {name: gzip.compress(f"\ufeff{name}".encode()) for name in names} | extra_files,
    )
    expected = [
        (f"file:{root}/{name}", 1, f"\ufeff{name}") for name in (*names, "plain.json")
    ]
    assert_rows(scan_json_lines(spark, root), expected)


def test_line_numbers_continue_across_blocks_and_gzip_members(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "BLOCK_BYTES", 16)
    texts = ["é" * (i % 40) for i in range(300)]
    members = (
        "".join(f"{text}\n" for text in chunk).encode()
        for chunk in (texts[:100], texts[100:])
    )
    lines_df = scan_json_lines(
        spark, write_tree(tmp_path, {"a.gz": b"".join(map(gzip.compress, members))})
    )
    assert_rows(lines_df.drop("input_file"), enumerate(texts, 1))


def test_large_file_lines_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "BLOCK_BYTES", 256)
    monkeypatch.setattr(folders, "LEAST_SHARED_BYTES", 1_000)
    texts = [str(i**5) for i in range(3_000)]
    large_gzip = gzip.compress("\n".join(texts).encode())
    # The second large file is deliberately truncated.
    contents = {"large": large_gzip, "cut": large_gzip[:-9]} | {
        f"small{n}": gzip.compress(b"one\ntwo") for n in range(20)
    }
    lines_df = scan_json_lines(spark, write_tree(tmp_path, contents), keep_errors=True)
    metadata_exprs = (
        "substring_index(input_file, '/', -1) AS name",
        "spark_partition_id() AS task",
    )
    rows = lines_df.selectExpr("*", *metadata_exprs).collect()
    assert_rows(
        [(row.line_no, row.line_text) for row in rows if row.name == "large"],
        enumerate(texts, 1),
    )
    assert sum(row.name.startswith("small") for row in rows) == 40
    assert [row.name for row in rows if row.error] == ["cut"]
    assert (
        max(Counter(row.task for row in rows if row.name == "large").values())
        < len(texts) / 4
    )


def test_corrupt_file_yields_error_row_or_raises(spark, tmp_path):
    # These files are deliberately corrupted.
    valid_gzip = gzip.compress(b"".join(b"%d\n" % i for i in range(500)))
    corrupt_files = {
        "cut": valid_gzip[: len(valid_gzip) // 2],
        "empty": b"",
        "one_byte": valid_gzip[:1],
        "checksum": valid_gzip[:-8] + bytes(8),
        "garbled": valid_gzip[:20] + b"\xff" * 30 + valid_gzip[50:],
        "trailing": valid_gzip + b"junk",
        "text.gz": b"{}\n",
    }
    root = write_tree(tmp_path, corrupt_files | {"sound": valid_gzip})
    lines_df = scan_json_lines(spark, root, keep_errors=True)
    lines_df = lines_df.selectExpr(
        "substring_index(input_file, '/', -1) AS name", "error"
    )
    assert_rows(lines_df.dropna().select("name"), zip(corrupt_files))
    assert lines_df.where("name = 'sound'").count() == 500
    with pytest.raises(PySparkException, match="cannot read file:"):
        scan_json_lines(spark, root).count()


def test_lists_wide_and_deep_directory_tree_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "FURTHER_FOLDERS", 1)
    contents = {f"_{n}/.{n % 3}/file": bytes(n) for n in range(70)} | {
        "a/b/c/d/e/f": b"deep",
        "top": b"",
    }
    (tmp_path / "hollow").mkdir()
    tree = list_tree(spark, write_tree(tmp_path, contents))
    dir_entries = [
        (f"{path.relative_to(tmp_path)}/", "folder", 0, None)
        for path in tmp_path.rglob("*/")
    ]
    assert_rows(
        tree.entries,
        dir_entries
        + [(path, "file", len(content), None) for path, content in contents.items()],
    )
    assert (tree.file_count, tree.byte_count) == (72, sum(map(len, contents.values())))
    assert_rows(scan_files(spark, str(tmp_path)), contents.items())


def test_listing_failure_raises_instead_of_returning_empty(spark, tmp_path):
    with pytest.raises(PySparkException, match="absent"):
        scan_files(spark, str(tmp_path / "absent"))
    write_tree(tmp_path, {os.fsdecode(b"odd/\xff"): b""})
    with pytest.raises(OSError, match="cannot list odd/"):
        scan_files(spark, str(tmp_path))


def test_scan_bundles_keeps_empty_files_and_ignores_unrelated_files(spark, tmp_path):
    root = tmp_path / "a b%20#é"
    contents = {
        "x y/config.json": b"\xff",
        "x y/x y.hql": b"",
        "x y/x y_extra.hql": b"extra",
        "x y/old/config.json": b"nested",
        "partial/config.json": b"{}",
        "top.txt": b"",
    }
    hidden_bundles = [
        (name, name.encode(), b"")
        for name in ("_stage", ".draft", "_a=b", "_metadata_of")
    ]
    for name, config, query in hidden_bundles:
        contents |= {
            f"{name}/config.json": config,
            f"{name}/{name}.hql": query,
            f"{name}/deep/_x": b"x",
        }
    bundles_df = scan_bundles(
        spark,
        write_tree(root, contents),
        {"config": "config.json", "query": "{name}.hql"},
    )
    assert_rows(bundles_df, [("x y", b"\xff", b""), *hidden_bundles])
    assert_rows(scan_files(spark, str(root)), contents.items())


def test_write_files_requires_new_directory_and_rejects_path_traversal(spark, tmp_path):
    ddl = "file_path string, place int, content string"
    chunks_df = make_df(
        spark, ddl, [("a/b c", 2, "two"), ("a/b c", 1, "one"), ("empty", 1, "")]
    )
    write_files(chunks_df, str(tmp_path / "a b%20"))
    assert [
        (tmp_path / "a b%20" / path).read_text() for path in ("a/b c", "empty")
    ] == ["onetwo", ""]
    with pytest.raises(FileExistsError):
        write_files(make_df(spark, ddl, []), str(tmp_path))
    with pytest.raises(PySparkException, match="not a plain relative path"):
        write_files(
            make_df(spark, ddl, [("../outside", 1, "")]), str(tmp_path / "other")
        )
