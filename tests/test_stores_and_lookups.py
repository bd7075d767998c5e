import gzip
import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from insightmill.plans import control, lookups
from insightmill.plans.api_entries import ApiEntry, derive_api_entry
from insightmill.plans.build import Definition, build_insight
from insightmill.plans.export_folders import (
    get_configured_keys,
    load_export_folders,
    write_export_folders,
)
from insightmill.plans.item_store import ItemStore, UpsertStore
from insightmill.plans.retirement import retire_deleted
from insightmill.plans.routing import lookup_routed, get_routed_item
from insightmill.sources.datasets import COLUMNS, read_table, create_scratch_workspace
from insightmill.sources.groups import GroupedTable
from insightmill.sources.workspace import parse_columns
from tests.support import (
    assert_rows,
    data_files,
    make_definition,
    make_df,
    make_listing,
    local,
    write_tree,
)


def make_export(spark, insight: str, day: int, file: str, *texts: str):
    moment = datetime(2025, 3, day)
    rows = [
        (f"{insight}/{day}/{file}", n, insight, "k", text, moment, moment)
        for n, text in enumerate(texts, 1)
    ]
    return make_df(spark, COLUMNS["export_lines"], rows)


def items(store) -> dict[tuple[str, str], str]:
    return {row[:2]: row.item for row in store.items().rows.collect()}


def test_newer_exports_replace_older_ones_in_any_order(spark, workspace):
    store = ItemStore(workspace)
    store.load(make_export(spark, "a", 1, "x", '{"k":"gone"}', '{"k":"kept","v":1}'))
    for _ in range(2):
        store.load(
            make_export(spark, "a", 3, "y", '{"k":"kept","v":3}', "made-up junk")
        )
    store.load(make_export(spark, "a", 3, "x", '{"k":"kept","v":2}', '{"k":"more"}'))
    store.load(make_export(spark, "a", 2, "x", '{"k":"late"}'))
    assert items(store) == {
        ("a", "kept"): '{"k":"kept","v":3}',
        ("a", "more"): '{"k":"more"}',
    }
    assert_rows(
        store.quarantine.lines(), [("a/3/y", 2, "a", "made-up junk", "bad_json")]
    )


def test_an_export_without_items_still_replaces_and_stays_known(spark, workspace):
    store = ItemStore(workspace)
    for day, text in ((1, '{"k":"x"}'), (3, "{}"), (2, '{"k":"x"}')):
        store.load_items(make_export(spark, "a", day, "x", text))
    assert (
        items(store) == {} and lookups.get_item(store, "get_a", "x").outcome == "miss"
    )


def test_a_load_writes_only_its_own_insights_and_answers_read_only_theirs(
    spark, workspace
):
    store = ItemStore(workspace)
    many = [f'{{"k":"{number}"}}' for number in range(50)]
    store.load(
        make_export(spark, "a", 1, "x", *many).union(
            make_export(spark, "b", 1, "x", *many)
        )
    )
    before = data_files(workspace.home("items__parts"))
    ItemStore(workspace.reopened()).load(make_export(spark, "b", 2, "x", '{"k":"new"}'))
    workspace.discard_leftovers("items__parts")
    assert before < data_files(workspace.home("items__parts"))
    assert [
        folder.row_count for folder in workspace.version("items__parts").folders
    ] == [100, 1]
    assert len(items(store)) == 51

    asked = [
        (number, "get_b", "k", f'{{"k":"{key}"}}', None, None)
        for number, key in enumerate(["new", "7"])
    ]
    answers = lookups.lookup_from_store(
        store, make_df(spark, COLUMNS["lookup_requests"], asked)
    )
    assert (
        set(map(local, answers.inputFiles()))
        == data_files(workspace.home("items__parts")) - before
    )
    assert_rows(answers.select("request_id", "outcome"), [(0, "hit"), (1, "miss")])


def test_a_lookup_at_any_moment_of_a_load_gets_the_old_item_or_the_new(
    spark, workspace, monkeypatch
):
    old = '{"k":"x","v":1}'
    new = '{"k":"x","v":2}'
    seen = []
    reader = ItemStore(workspace.separate_reader())
    switch = workspace._switch
    assert lookups.get_item(reader, "get_a", "x").outcome == "unknown_insight"
    ItemStore(workspace).load_items(make_export(spark, "a", 1, "x", old))
    begun = reader.items().rows.select("item")

    def switch_and_look(*versions):
        switch(*versions)
        seen.append(lookups.get_item(reader, "get_a", "x").value)

    monkeypatch.setattr(workspace, "_switch", switch_and_look)
    ItemStore(workspace).load_items(make_export(spark, "a", 2, "x", new))
    assert seen == [old, new, new] and begun.collect() == [(old,)]


def test_compaction_changes_no_item(spark, workspace):
    store = ItemStore(workspace)
    one, other = '{"k":"x"}', '{"k":"y"}'
    for insight, texts in {
        "a": [one, other],
        "b": [one],
        "c": ["{}"],
        "d": [one],
    }.items():
        store.load_items(make_export(spark, insight, 1, "x", *texts))
    before = items(store)
    store.compact()
    assert (
        items(store) == before and len(workspace.version("items__parts").folders) == 1
    )
    assert lookups.get_item(store, "get_c", "x").outcome == "miss"


def test_retiring_removes_the_deleted_insights_and_nothing_more(spark, workspace):
    store = ItemStore(workspace)
    store.load_items(
        make_export(spark, "parked", 1, "x", '{"k":"x"}').union(
            make_export(spark, "gone", 1, "x", '{"k":"x"}')
        )
    )
    vault = [
        ("gone", "1", "a"),
        ("gone", "1", "a"),
        (None, "1", "b"),
        ("parked", "1", "c"),
    ]
    statuses = make_df(
        spark, "a string, b string", [("gone", None), ("parked", "PENDING,")]
    )
    control.import_state(
        workspace, make_df(spark, "a string, b string, c string", vault), statuses
    )
    folder = make_listing(
        spark,
        make_definition("parked", run_code="PARK"),
        {"gone": b"a file, not a folder"},
    )
    assert_rows(retire_deleted(workspace, folder), [("gone", 2, 1, 1)])
    assert retire_deleted(workspace, folder).isEmpty()
    assert lookups.get_item(store, "get_gone", "x").outcome == "unknown_insight"
    assert lookups.get_item(store, "get_parked", "x").outcome == "hit"
    for table in ("items", "items__parts", "items__groups"):
        assert_rows(
            spark.table(workspace.qualified(table)).select("insight_name"),
            [("parked",)],
        )
    assert_rows(workspace.scan_table(control.VAULT), vault[2:])
    assert_rows(workspace.scan_table(control.STATUS), [("parked", "PENDING,")])


def test_retiring_also_removes_items_that_were_replaced_but_still_stored(
    spark, workspace
):
    store = ItemStore(workspace)
    store.load_items(
        make_export(spark, "stays", 1, "x", '{"k":"x"}').union(
            make_export(spark, "gone", 1, "x", '{"k":"old"}')
        )
    )
    store.load_items(make_export(spark, "gone", 2, "x", '{"k":"new"}'))
    store.load_items(make_export(spark, "apart", 1, "x", '{"k":"y"}'))
    untouched = workspace.version("items__parts").folders[-1]
    assert_rows(
        workspace.scan_table("items").select("item_key"), zip(["x", "new", "y"])
    )
    retire_deleted(
        workspace,
        make_listing(spark, make_definition("stays"), make_definition("apart")),
    )
    assert_rows(workspace.scan_table("items__parts").select("item_key"), zip("xy"))
    assert untouched in workspace.version("items__parts").folders


def test_loads_of_different_insights_at_once_lose_nothing(spark, workspace):
    def load(name: str) -> None:
        ItemStore(workspace.reopened()).load_items(
            make_export(spark, name, 1, "x", '{"k":"x"}')
        )

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(load, "abcde"))
    assert items(ItemStore(workspace)).keys() == {(name, "x") for name in "abcde"}


def test_files_are_recorded_only_once_they_are_loaded(spark, workspace, monkeypatch):
    def refuse(*_):
        raise OSError("storage is down")

    store = ItemStore(workspace)
    lines = make_export(spark, "a", 1, "x", '{"k":"x"}', "{}")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(GroupedTable, "replace", refuse)
        store.load_new_files(lines)
    assert [store.load_new_files(lines.union(lines)) for _ in range(2)] == [1, 0]
    assert_rows(store.loaded_files().rows, [("a/1/x", 1, 2, 1)])
    assert store.quarantine.lines().count() == 1


def test_a_run_without_files_still_counts_as_a_run(spark, workspace):
    store = ItemStore(workspace)
    lines = make_export(spark, "a", 1, "x", '{"k":"x"}')
    assert [
        store.load_new_files(offered) for offered in (lines.where("false"), lines)
    ] == [0, 1]
    assert store.loaded_files().rows.first().run_no == 2


def test_export_files_hold_nothing_but_their_lines(spark, tmp_path):
    lines = make_export(spark, "_a", 1, "x.gz", '{"k":"x"}\r', "", "é")
    write_export_folders(lines.union(lines), str(tmp_path))
    (file,) = tmp_path.glob("*/*")
    assert str(file.relative_to(tmp_path)) == "%5Fa/%5Fa%2F1%2Fx.gz"
    assert gzip.decompress(file.read_bytes()) == '{"k":"x"}\r\n\né\n'.encode()


def test_a_tree_of_raw_files_is_loaded_as_the_configs_say(spark, workspace, tmp_path):
    keyed = {"storage": "dynamo", "insight_key": "k"}
    configs = [make_definition(name, **keyed) for name in ("a", "_b", "emptied")]
    configs += [
        make_definition("plain"),
        make_definition("keyless", storage="dynamo"),
        {"cut/config.json": b'{"made up":'},
    ]
    names = "a", "_b", "plain", "keyless", "cut", "unknown"
    contents = {
        f"{name}/1+1.gz": gzip.compress(b'{"k":"x","v":1}\nmade-up junk\n{"k":"x"}')
        for name in names
    }
    root = write_tree(
        tmp_path,
        contents
        | {"emptied/none.gz": gzip.compress(b""), "loose.gz": gzip.compress(b"{}")},
    )

    store = ItemStore(workspace)
    for name in ("emptied", "plain"):
        store.load_items(make_export(spark, name, 1, "x", '{"k":"old"}'))
    report = load_export_folders(
        store, root, get_configured_keys(make_listing(spark, *configs))
    )
    outcomes = {
        "plain": "not_keyed",
        "keyless": "no_key",
        "cut": "bad_config",
        "unknown": "no_config",
    }
    expected = [
        (name, outcomes.get(name, "loaded"), 1, []) for name in (*names, "emptied")
    ]
    assert_rows(report, [*expected, (None, "no_folder", 1, [])])
    assert_rows(
        store.items().rows.select("insight_name", "item_key", "input_file", "line_no"),
        [
            ("a", "x", "1+1.gz", 3),
            ("_b", "x", "1+1.gz", 3),
            ("plain", "old", "plain/1/x", 1),
        ],
    )
    assert_rows(
        store.quarantine.lines(),
        [("1+1.gz", 2, name, "made-up junk", "bad_json") for name in ("a", "_b")],
    )


def test_a_damaged_or_empty_folder_keeps_its_items_while_the_others_load(
    spark, workspace, tmp_path
):
    # The damage is made up for this test.
    sound = gzip.compress(b'{"k":"new"}\n{"k":"\xff"}\n')
    contents = {"hidden/_1.gz": sound, "hidden/.2.gz": gzip.compress(b'{"k":"more"}')}
    contents |= {
        "cut/1.gz": sound,
        "cut/2.gz": sound[:-9],
        os.fsdecode(b"unlisted/\xff"): sound,
    }
    contents |= {"labelled/at=1&key=k/1.gz": b"", "labelled/at=2&key=k/2.gz": sound}
    (tmp_path / "empty").mkdir()
    store = ItemStore(workspace)
    names = ["hidden", "cut", "empty", "unlisted"]
    store.load_items(
        reduce(
            DataFrame.union,
            (make_export(spark, name, 1, "x", '{"k":"old"}') for name in names),
        )
    )

    keys = make_df(
        spark, "insight_name string, key_name string", [(name, "k") for name in names]
    )
    report = load_export_folders(store, write_tree(tmp_path, contents), keys)
    assert_rows(
        report.withColumn(
            "damage",
            expr(
                "transform(damage, d -> d.input_file || ' ' || split(d.error, ':')[0])"
            ),
        ),
        [
            ("hidden", "loaded", 2, []),
            ("cut", "damaged", 2, ["2.gz EOFError"]),
            ("empty", "empty", 0, []),
            ("unlisted", "damaged", 0, [" UnicodeDecodeError"]),
            ("labelled", "loaded", 2, ["1.gz BadGzipFile"]),
        ],
    )
    loaded = {("hidden", "new"), ("hidden", "more"), ("labelled", "new")}
    assert items(store).keys() == loaded | {(name, "old") for name in names[1:]}
    rejected = store.quarantine.lines().select("insight_name", "line_no", "reason")
    assert_rows(rejected, [("hidden", 2, "bad_json"), ("labelled", 2, "bad_json")])


def test_a_file_has_its_least_key_name_and_a_line_for_each_line_feed(
    spark, workspace, tmp_path
):
    lines = make_export(spark, "a", 1, "x", '{"j":"1"}\n{"j":"2"}', '{"j":"3","k":"4"}')
    store = ItemStore(workspace)
    mixed = lines.withColumn("key_name", expr("IF(line_no = 1, 'j', 'k')"))
    load_export_folders(
        store, write_export_folders(mixed, str(tmp_path), labelled=True)
    )
    assert_rows(
        store.items().rows.select("item_key", "line_no"), [("1", 1), ("2", 2), ("3", 3)]
    )


def test_merging_late_or_again_changes_no_newer_item(spark, workspace):
    store = UpsertStore(workspace)
    newer = make_export(spark, "a", 2, "x", '{"k":"x","v":2}')
    older = make_export(spark, "a", 1, "z", '{"k":"x"}', '{"k":"y"}')
    for lines in (newer, older, older):
        store.merge(lines)
    first = datetime(2025, 3, 1)
    second = datetime(2025, 3, 2)
    assert_rows(
        store.items(),
        [
            ("a", "x", '{"k":"x","v":2}', second, first),
            ("a", "y", '{"k":"y"}', first, first),
        ],
    )


def sample_by_outcome(answers, requests) -> list:
    rows = (
        answers.join(requests.distinct(), "request_id").orderBy("request_id").collect()
    )
    return list({(row.outcome, row.request_id % 3): row for row in rows}.values())


def test_single_and_bulk_answers_of_a_store_agree(spark, workspace, data_dir):
    store = ItemStore(workspace)
    requests = read_table(spark, data_dir, "lookup_requests")
    store.load_items(read_table(spark, data_dir, "export_lines"))
    examples = sample_by_outcome(lookups.lookup_from_store(store, requests), requests)
    assert len({row.outcome for row in examples}) == 4
    for row in examples:
        assert lookups.get_item(store, row.method_name, row.lookup_value) == (
            row.outcome,
            row.item,
        )


def test_single_and_bulk_answers_of_a_table_agree(spark, data_dir):
    workspace = create_scratch_workspace(spark, data_dir, "site_visits")
    columns = ("visit_id", "amount", "tags")
    resolver = lookups.TableResolver(
        workspace, "site_visits", ("account_ref", "product"), columns=columns
    )
    requests = read_table(spark, data_dir, "lookup_requests").where(
        "try_parse_json(arguments) IS NOT NULL"
    )
    examples = sample_by_outcome(resolver.answer_all(requests), requests)
    assert len({row.outcome for row in examples}) == 4
    for row in examples:
        value = {name: row[name] for name in columns} if row.outcome == "hit" else None
        assert resolver.answer(
            row.method_name, row.key_name, json.loads(row.arguments)
        ) == (row.outcome, value)


def test_a_missing_table_is_an_answer_and_not_an_error(spark, workspace):
    resolver = lookups.TableResolver(workspace, "absent", ["k"])
    requests = make_df(
        spark,
        COLUMNS["lookup_requests"],
        [(1, "get_absent", "k", '{"k":"x"}', None, None)],
    )
    assert_rows(resolver.answer_all(requests), [(1, "500")])
    assert resolver.answer("get_absent", "k", {"k": "x"}).outcome == "500"


def test_finding_rows_needs_a_prefix_and_a_table(workspace):
    with pytest.raises(ValueError, match="get_"):
        lookups.find_rows(workspace, "fetch_t", "k", "x")
    with pytest.raises(LookupError, match="no table"):
        lookups.find_rows(workspace, "get_t; DROP TABLE x", "k", "x")


def test_a_typed_item(workspace):
    build_insight(
        workspace,
        Definition(
            "t", "SELECT 'x', 7, 1.50", "k string, n int, d decimal(5,2)", True, "k"
        ),
    )
    assert lookups.get_typed_item(workspace, "t", "x") == (
        "hit",
        {"k": "x", "n": 7, "d": 1.5},
    )
    assert lookups.get_typed_item(workspace, "t", "X") == ("miss", None)


def test_items_are_not_served_once_their_insight_is_no_longer_keyed(workspace):
    for keyed in (True, False):
        build_insight(workspace, Definition("t", "SELECT 'x'", "k string", keyed, "k"))
    with pytest.raises(LookupError, match="without keyed storage"):
        lookups.get_typed_item(workspace, "t", "x")
    assert (
        lookups.get_item(ItemStore(workspace), "get_t", "x").outcome
        == "unknown_insight"
    )


@pytest.mark.parametrize(
    ("kind", "values", "spellings"),
    [
        ("boolean", "true, false", ["true", "false"]),
        ("decimal(12,8)", "1.5, 0", ["1.50000000", "0.00000000"]),
        (
            "timestamp_ntz",
            "TIMESTAMP_NTZ '2025-03-09 02:30:00'",
            ["2025-03-09 02:30:00.000000"],
        ),
    ],
)
def test_keys_are_spelled_as_their_column_spells_them(
    workspace, kind, values, spellings
):
    for name, keyed in (("items_of", True), ("rows_of", False)):
        build_insight(
            workspace,
            Definition(
                name, f"SELECT explode(array({values}, NULL))", f"k {kind}", keyed, "k"
            ),
        )
        assert all(
            get_routed_item(workspace, f"get_{name}", text) == ("hit", {"k": text})
            for text in spellings
        )
    assert workspace.scan_table("items_of__keyed").count() == len(spellings)


def test_requests_are_routed_by_what_was_stored_with_each_build(spark, workspace):
    query = "VALUES ('x', 2, 0.5, NULL), ('x', 10, 0.1, NULL), (' ', NULL, 1, DATE '2025-03-09')"
    for name, keyed, key in (
        ("fast", True, "K"),
        ("slow", False, "K"),
        ("keyless", False, None),
    ):
        build_insight(
            workspace,
            Definition(
                name, query, "k varchar(5), n int, d decimal(3,2), Day date", keyed, key
            ),
        )
    smallest = ["x", "2", "0.50", None]
    blank = [" ", None, "1.00", "2025-03-09"]
    cases = {
        ("get_fast", "K", "x"): ("hit", "keyed", smallest),
        ("get_slow", "K", "x"): ("hit", "table", smallest),
        ("get_other", "K", " "): ("hit", "table", blank),
        ("get_fast", "K", " "): ("miss", "keyed", None),
        ("get_slow", "K", "X"): ("miss", "table", None),
        ("get_fast", "k", "x"): ("wrong_key", None, None),
        ("get_keyless", "k", "x"): ("wrong_key", None, None),
        ("get_fast__keyed", "K", "x"): ("unknown_insight", None, None),
        ("get_../x", "K", "x"): ("unknown_insight", None, None),
        ("fast", "K", "x"): ("bad_request", None, None),
        ("get_fast", "K", 7): ("bad_request", None, None),
    }
    rows = [
        (n, method, key, json.dumps({key: value}), None, None)
        for n, (method, key, value) in enumerate(cases)
    ]
    reader = workspace.separate_reader()
    aliases = {"other": "slow"}
    answers = lookup_routed(
        reader, make_df(spark, COLUMNS["lookup_requests"], rows * 2), aliases
    )
    assert_rows(
        answers, [(number, *answer) for number, answer in enumerate(cases.values())]
    )
    for (method, key, value), (outcome, _, cells) in cases.items():
        if key == "K":
            single = get_routed_item(reader, method, value, aliases)
            assert (single.outcome, single.value and list(single.value.values())) == (
                outcome,
                cells,
            )


def test_an_entry_names_the_fields_and_what_cannot_be_served():
    servable = "K bigint, a array<decimal>, d decimal(5,1), b boolean"
    fields = ["k: Int!", "a: [Float]", "d: Float", "b: Boolean"]
    assert derive_api_entry(parse_columns(servable), "k", True) == ApiEntry(
        "keyed", "k", fields, [], True
    )
    assert not derive_api_entry(parse_columns(servable), "absent", False).servable
    mixed = parse_columns(
        f"{servable}, T tinyint, s array<decimal(5,1)>, n array<array<int>>"
    )
    assert derive_api_entry(mixed, "K", False) == ApiEntry(
        "table", "K", fields, ["t", "s", "n"], False
    )
