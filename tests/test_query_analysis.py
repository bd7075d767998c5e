"""Tests for dry runs, column lineage and SQL dialect compatibility functions."""

import random

from pyspark.errors import PySparkException

from insightmill.functions.dialect import register_presto_functions
from insightmill.plans import shapes
from insightmill.plans.dry_run import analyse_definitions
from insightmill.queries.definitions import dry_run_definitions
from insightmill.reports.lineage import trace_columns
from insightmill.sources.datasets import read_table, create_scratch_workspace
from insightmill.sources.workspace import Workspace, parse_columns
from tests.support import assert_rows, make_definition, make_listing

# Each case is (query, column DDL, expected error category or None if valid).
CASES = [
    (
        "SELECT n_name, count(*) FROM nation GROUP BY 1; -- from nowhere",
        "k string, n int",
        None,
    ),
    (
        "SELECT upper(n_name) k, length(k) + 1 AS n, n * 2 FROM nation",
        "k string, n int, m bigint",
        None,
    ),
    (
        "select sum(n.n_nationkey), lower(n_name) AS k FROM nation AS n GROUP BY k",
        "n bigint, k string",
        None,
    ),
    (
        "SELECT b.s.a, extract(year FROM b.d) FROM nation n LEFT JOIN base b ON b.k = n.n_name",
        "a int, y int",
        None,
    ),
    (
        "SELECT 'a, from x', CASE WHEN k IS NULL THEN 1 END FROM base WHERE k <> ' on x'",
        "a string, b int",
        None,
    ),
    (
        "SELECT k FROM base WHERE k IS DISTINCT FROM 'x'",
        "k varchar(9) COMMENT 'a, b > c'",
        None,
    ),
    (
        "SELECT * FROM base, nation WHERE false",
        "k string, s struct<z: bigint>, d date, a int, b string, c int",
        None,
    ),
    (
        "WITH c AS (SELECT k FROM base) SELECT k FROM c UNION SELECT n_name FROM nation",
        "k string",
        None,
    ),
    ("SELECT posexplode(array(k)), 1 FROM base", "place int, k string, n int", None),
    ("SELECT s FROM base", "`odd name` struct<`odd field`: int>", None),
    ("SELECT k FROM nowhere", "k string", "unknown_table"),
    ("SELECT k FROM (SELECT k FROM nowhere)", "k string", "unknown_table"),
    ("SELECT n.k FROM nation n JOIN base b ON true", "k string", "bad_query"),
    ("SELECT k FROM base a JOIN base b ON a.k = b.k", "k string", "bad_query"),
    (
        "SELECT n_name FROM nation n JOIN base b ON b.absent = n_name",
        "k string",
        "bad_query",
    ),
    (
        "SELECT k, d, count(*) FROM base GROUP BY 1",
        "k string, d date, n bigint",
        "bad_query",
    ),
    ("SELECT k, count(*) FROM base", "k string, n bigint", "bad_query"),
    (
        "SELECT 1 FROM nation n JOIN base a ON b.k = n_name JOIN base b ON true",
        "n int",
        "bad_query",
    ),
    ("SELECT no_function(k) FROM base", "k string", "bad_query"),
    ("DROP TABLE nation", "k string", "bad_query"),
    ("", "k string", "bad_query"),
    ("SELECT k FROM base", "k text", "bad_column_list"),
    ("SELECT k, k FROM base", "k string, K string", "bad_column_list"),
    ("SELECT k FROM base", "k string, n int", "column_count"),
    ("SELECT k FROM base", "k int", "column_type"),
    ("SELECT s FROM base", "s map<string,int>", "column_type"),
]


def _columns_or_none(get_schema, text: str) -> list[str] | None:
    try:
        return [column.dataType.simpleString().lower() for column in get_schema(text)]
    except (PySparkException, ValueError):
        return None


def test_shape_analysis_matches_full_query_and_ddl_analysis(
    spark, workspace, either_join
):
    workspace.create_table("t", "k string, n int, d date, s struct<a: int>, `año` int")
    workspace.create_table("u", "k string, m bigint")
    rng = random.Random(1)

    def pick_fragment(common_cases: list[str], edge_cases: list[str]) -> str:
        return rng.choice(edge_cases if rng.random() < 0.15 else common_cases)

    select_items = (
        [
            "t.k",
            "MAX(n)",
            "count(*)",
            "sum(t.n) * 2.50 AS x",
            "'a, FROM b'",
            "min(s.a) y",
            "max(año)",
            "max(`d`)",
        ],
        [
            "k",
            "n",
            "x + 1",
            "sum(m)",
            "t.*",
            "explode(collect_set(n))",
            "",
            "max(",
            "rank() OVER (ORDER BY max(n))",
        ],
    )
    joins = (
        [
            "",
            " JOIN u a ON a.k = t.k",
            "\r\nLEFT OUTER JOIN U AS a ON m > 5 FULL JOIN u b ON b.k = a.k",
        ],
        [
            " JOIN u ON rand() > 0",
            " LEFT SEMI JOIN u ON m = n",
            " JOIN u a ON b.m = 1 JOIN u b ON true",
            " JOIN u ON n",
        ],
    )
    filters = (
        [
            "",
            " WHERE n > 3200",
            " where d >= '2025-03-09' AND t.k <> ' group by 9'",
            " WHERE n IN (SELECT m FROM u)",
        ],
        [
            " WHERE",
            " WHERE s = 1",
            " WHERE count(*) > 1",
            " WHERE " + "(" * 30 + "n > 1" + ")" * 30,
            " WHERE d = 5",
        ],
    )
    groupings = (
        [
            " GROUP BY t.k",
            " GROUP BY t.k, n",
            " GROUP BY t.k HAVING count(*) > 1",
            " GROUP BY 1",
            "",
        ],
        [
            " GROUP BY 0",
            " GROUP BY 9",
            " GROUP BY 2, t.k",
            " GROUP BY ALL",
            " GROUP BY ROLLUP (t.k)",
            " GROUP BY n,",
        ],
    )
    column_types = (
        [
            " INT",
            " decimal(18, 4)",
            "\tstruct<a:int,b:map<string,int>>",
            " string COMMENT 'a, b > c'",
        ],
        [" text", ": int", " int,", " array<int", "", " int -- a, b\n"],
    )
    cases = {}
    for i in range(250):
        positions = range(rng.randint(1, 3))
        query = f"SELECT {', '.join(pick_fragment(*select_items) for _ in positions)} FROM t{pick_fragment(*joins)}{pick_fragment(*filters)}{pick_fragment(*groupings)}"
        cases[f"case{i}"] = query, ",\n".join(
            f"c{position}{pick_fragment(*column_types)}" for position in positions
        )

    def normalize_types(columns, error) -> list[str] | None:
        return (
            None
            if error
            else _columns_or_none(
                parse_columns, ", ".join(f"c {column.type}" for column in columns)
            )
        )

    listing_df = make_listing(
        spark,
        *(
            make_definition(name, *query_and_ddl)
            for name, query_and_ddl in cases.items()
        ),
    )
    results = analyse_definitions(workspace, listing_df, ["t", "u"]).folders.collect()
    for row in results:
        query, ddl = cases[row.insight_name]
        expected_types = _columns_or_none(
            lambda sql: workspace.run_sql(sql).schema, query
        )
        assert (
            normalize_types(row.selected, row.query_error or row.unknown_table)
            == expected_types
        ), query
        assert normalize_types(row.declared, row.list_error) == _columns_or_none(
            parse_columns, ddl
        ), ddl
    assert (
        len(results) == len(cases)
        and 50 < sum(row.query_error is None for row in results) < 200
    )


def test_shapes_are_deduplicated_across_definitions(spark, workspace):
    workspace.create_table("t0", "k string, n int")
    rng = random.Random(1)
    aggregates = ["min(v.n)", "max(v.n)", "sum(v.n)", "avg(v.n)", "count(*)"]
    definitions = [
        make_definition(
            f"t{i}",
            f"""SELECT v.k, {", ".join(rng.sample(aggregates, 2))}
            FROM t0 v LEFT JOIN t{i - 1} p ON p.k = v.k WHERE v.n > {i} AND v.k <> 'x{i}' GROUP BY 1""",
            f"k string, first{i} double, second{i} double",
        )
        for i in range(1, 1_001)
    ]
    folders_df, catalog = analyse_definitions(
        workspace, make_listing(spark, *definitions), ["t0"]
    )
    assert folders_df.where("fault IS NULL").count() == len(definitions)
    query_shapes = shapes.extract_query_shapes(
        folders_df.select("insight_name", "query"), catalog
    ).collect()
    assert len({shape.insight_name for shape in query_shapes}) == len(definitions)
    # One distinct shape per aggregate, plus one each for the key, the join and the filter.
    assert len({shape.question for shape in query_shapes}) == len(aggregates) + 3
    column_shapes_df = (
        shapes.extract_column_list_shapes(folders_df).select("question").distinct()
    )
    assert_rows(column_shapes_df, [("value string",), ("value double",)])


def test_dry_run_reports_every_folder_for_edge_case_inputs(spark, odd_dir, empty_dir):
    files_df = read_table(spark, odd_dir, "definition_files").where(
        "contains(file_path, '/')"
    )
    folder_names_df = files_df.selectExpr(
        "substring_index(file_path, '/', 1)"
    ).distinct()
    assert_rows(
        dry_run_definitions(spark, odd_dir).select("insight_name"), folder_names_df
    )
    assert dry_run_definitions(spark, empty_dir).isEmpty()


def test_lineage_maps_columns_by_position_across_query_types(spark, data_dir):
    queries = {
        "base": "SELECT n_name AS b, n_nationkey + n_regionkey AS a FROM nation WHERE n_regionkey > 0",
        "united": "WITH c AS (SELECT a FROM base) SELECT a, 1 FROM c UNION SELECT r_name, 2 FROM region",
        "rolled": "SELECT a, (SELECT max(r_regionkey) FROM region) FROM base GROUP BY ROLLUP (a)",
        "exploded": "SELECT explode(split(a, '_')), count(*) OVER (ORDER BY b) FROM base",
        "broken": "SELECT nothing, 1 FROM base",
        "behind": "SELECT a, n_nationkey FROM broken JOIN nation",
        "narrow": "SELECT 1",
        "ring": "SELECT a, 1 FROM ring",
    }
    definitions = [
        make_definition(name, query, "a string, b bigint")
        for name, query in queries.items()
    ]
    listing_df = make_listing(
        spark, *definitions, make_definition("unlisted", ddl="n no_type")
    )
    sources = {
        ("base", "a"): ["nation.n_name"],
        ("base", "b"): ["nation.n_nationkey", "nation.n_regionkey"],
        ("united", "a"): ["nation.n_name", "region.r_name"],
        ("rolled", "a"): ["nation.n_name"],
        ("rolled", "b"): ["region.r_regionkey"],
        ("exploded", "a"): ["nation.n_name"],
        ("exploded", "b"): ["nation.n_nationkey", "nation.n_regionkey"],
        ("behind", "b"): ["nation.n_nationkey"],
    }
    expected = [
        (*column, *name.split("."))
        for column, names in sources.items()
        for name in names
    ]
    lineage_df = trace_columns(
        create_scratch_workspace(spark, data_dir, "nation", "region"),
        listing_df,
        ["nation", "region"],
    )
    literal_columns = [("united", "b", None, None), ("ring", "b", None, None)]
    assert_rows(
        lineage_df.where("problem IS NULL").drop("problem"), expected + literal_columns
    )
    errors = {
        row[:2]: row.problem
        for row in lineage_df.where("problem IS NOT NULL").collect()
    }
    expected_errors = dict.fromkeys(
        [("broken", "a"), ("broken", "b"), ("behind", "a")],
        "broken: [UNRESOLVED_COLUMN",
    )
    expected_errors |= dict.fromkeys(
        [("narrow", "a"), ("narrow", "b")],
        "narrow: 1 columns are selected, but 2 declared",
    )
    expected_errors |= {("ring", "a"): "cycle", ("unlisted", None): "unlisted: "}
    assert errors.keys() == expected_errors.keys() and all(
        message in errors[column] for column, message in expected_errors.items()
    )


def test_lineage_resolves_names_or_falls_back_to_all_candidate_sources(
    spark, workspace, either_join
):
    workspace.create_table("t", "x int, y int")
    workspace.create_table("u", "x int, `odd, name` int")
    workspace.create_table("w", "s struct<p: int, q: int>")
    other_workspace = Workspace.scratch(spark)
    other_workspace.create_table("t", "x int, z int")
    both_columns = "t.x|t.y"
    qualified_table = f"{other_workspace.database}.t"
    # Map each query to the expected sources of its first and second output columns.
    exact_cases = {
        "SELECT * FROM t": ("t.x", "t.y"),
        "SELECT r.x, l.x FROM t AS l JOIN u r ON l.y = r.x": ("u.x", "t.x"),
        "SELECT y, `odd, name` FROM t, u": ("t.y", "u.odd, name"),
        "SELECT z, n FROM (SELECT v + 1 z, n FROM (SELECT x * y AS v, count(*) AS n FROM t GROUP BY 1))": (
            both_columns,
            "",
        ),
        "SELECT q.* FROM (SELECT y AS p, 1 AS one FROM t) q": ("t.y", ""),
        "SELECT 'y, x', x -- , y\nFROM t": ("", "t.x"),
        "SELECT hash(*), x AS case6 FROM t": (both_columns, "t.x"),
        "SELECT 1, x IS DISTINCT FROM y FROM t": ("", both_columns),
        "SELECT x, cluster FROM (SELECT x, y AS cluster FROM t)": ("t.x", "t.y"),
        "SELECT s.* FROM w": ("w.s", "w.s"),
        "SELECT w.s.p, 1 FROM w": ("w.s", ""),
        f"SELECT z, o.x FROM {qualified_table} o JOIN u": (
            f"{qualified_table}.z",
            f"{qualified_table}.x",
        ),
    }
    fallback_cases = {
        "SELECT x, 1 FROM (SELECT x FROM t UNION SELECT y FROM t)": (
            both_columns,
            both_columns,
        ),
        "SELECT p, q FROM (SELECT x, y FROM t) renamed(p, q)": (
            both_columns,
            both_columns,
        ),
        "SELECT e, x FROM t LATERAL VIEW explode(array(y)) v AS e": (
            both_columns,
            both_columns,
        ),
        "SELECT "
        + "(" * 30
        + "x"
        + ")" * 30
        + ", y FROM t": (both_columns, both_columns),
    }
    cases = exact_cases | fallback_cases
    listing_df = make_listing(
        spark,
        *(
            make_definition(f"case{i}", query, "a string, b string")
            for i, query in enumerate(cases)
        ),
    )
    expected = [
        (f"case{i}", column, *(source.rsplit(".", 1) if source else (None, None)), None)
        for i, sources in enumerate(cases.values())
        for column, names in zip("ab", sources)
        for source in names.split("|")
    ]
    assert_rows(trace_columns(workspace, listing_df, ["t", "u", "w"]), expected)


def test_presto_functions_work_in_table_refresh(spark, workspace):
    register_presto_functions(spark)
    query = """
        SELECT strpos(text, 'a'), json_extract_scalar(text, '$.a[0]'), json_extract_scalar(text, '$.a'),
               json_extract(text, '$.a'), max(day_of_week(from_iso8601_date('2025-03-09')))
        FROM VALUES ('{"a":[5]}') AS t(text) GROUP BY text"""
    workspace.refresh_table("t", "a int, b string, c string, d string, e int", query)
    assert_rows(workspace.scan_table("t"), [(3, "5", None, "[5]", 7)])
