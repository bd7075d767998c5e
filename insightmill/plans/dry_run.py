"""Find definitions that would fail to build, without running a build or reading source data.

Joins match each query to the tables it reads, and its output columns to the declared columns and the key.
Resolving expressions requires Spark's analyser, which cannot run on executors. Executors therefore normalize
the definitions into shapes, the driver analyses each distinct shape once, and the results are joined back.
An insight referenced by a query is replaced with a stub row that has its declared schema.
"""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_replace
from pyspark.sql.types import DataType, Row, StructType

from insightmill.functions.sql_text import strip_comments
from insightmill.functions.text import decode_utf8
from insightmill.operators.execution import (
    Sized,
    checkpointed,
    sized,
    spool_to_dataframe,
    with_column_evaluated_once,
)
from insightmill.operators.joins import join_many_to_one
from insightmill.plans import definitions, shapes
from insightmill.plans.build import summarize_error
from insightmill.sources.workspace import Workspace, parse_columns

_COLUMN_TYPE = pa.struct({"name": pa.string(), "type": pa.string()})
_ANALYSIS_RESULT_SCHEMA = pa.schema(
    {"question": pa.string(), "columns": pa.list_(_COLUMN_TYPE), "error": pa.string()}
)
_ANALYSIS_BATCH_SIZE = 1_000
_ANALYSER_THREADS = 8

# (problem, SQL condition, SQL detail expression), in the order a build would encounter them.
_RESOLUTION_CHECKS = (
    (
        "unreadable_text",
        "query IS NULL OR ddl IS NULL",
        "'the query or the column list is not UTF-8'",
    ),
    (
        "unknown_table",
        "unknown_table IS NOT NULL",
        "'there is no table ' || unknown_table",
    ),
    ("bad_query", "query_error IS NOT NULL", "query_error"),
    ("bad_column_list", "list_error IS NOT NULL", "list_error"),
    (
        "column_count",
        "size(selected) <> size(declared)",
        "size(selected) || ' columns are selected, but ' || size(declared) || ' declared'",
    ),
)
_STORAGE_CHECKS = (
    ("column_type", "type_error IS NOT NULL", "type_error"),
    (
        "missing_key",
        f"storage = '{definitions.KEYED_STORAGE}' AND array_contains(declared.name, lower(insight_key)) IS NOT TRUE",
        "coalesce(insight_key, 'no insight_key')",
    ),
)


class DefinitionAnalysis(NamedTuple):
    """Static analysis results for a definitions folder.

    `folders` has one row per `insight_name` with its `verdict`, its comment-stripped `query`, the `selected` and
    `declared` columns as `(name, type)`, and `fault`, the first `(problem, detail)` that prevents matching the two.
    `catalog` has the `name`, `columns` and `is_source` of every table a query may read.
    """

    folders: DataFrame
    catalog: Sized


def dry_run(
    workspace: Workspace,
    listing: DataFrame,
    sources: Sequence[str],
    *,
    database: str | None = None,
) -> DataFrame:
    """Return `(insight_name, outcome, problem, detail)` per folder, with outcome 'ok', 'would_fail' or 'skipped'.

    Queries may read the workspace tables in `sources` and any active insight, either unqualified or
    qualified with `database`. Each query is validated as if those insights had already been built.
    """
    folders = checkpointed(
        analyse_definitions(workspace, listing, sources, database=database).folders
    )
    skip_reason = expr(
        "IF(verdict <> 'active', struct(verdict AS problem, string(NULL) AS detail), NULL)"
    )
    outcome = "IF(verdict <> 'active', 'skipped', IF(fault IS NULL, 'ok', 'would_fail')) AS outcome"
    return (
        folders.join(_find_type_errors(workspace, folders), "insight_name", "left")
        .withColumn(
            "fault",
            coalesce(skip_reason, "fault", _first_failed_check(_STORAGE_CHECKS)),
        )
        .selectExpr("insight_name", outcome, "fault.*")
    )


def analyse_definitions(
    workspace: Workspace,
    listing: DataFrame,
    sources: Sequence[str],
    *,
    database: str | None = None,
) -> DefinitionAnalysis:
    """Resolve the selected and declared columns of each active definition. See `dry_run` for the arguments."""
    classified = definitions.classify_definitions(
        shapes.repartition_for_parallelism(definitions.bundle_files(listing))
    )
    classified = definitions.with_settings(classified, "storage", "insight_key")
    database_prefix_pattern = (
        rf"(?i)(?<![\w.]){re.escape(database or workspace.database)}\."
    )
    query = regexp_replace(
        strip_comments(decode_utf8(col("query_bytes"))), database_prefix_pattern, ""
    )
    folders = with_column_evaluated_once(classified, "query", query).select(
        "insight_name",
        "verdict",
        "storage",
        "insight_key",
        "query",
        decode_utf8(col("ddl_bytes")).alias("ddl"),
    )
    folders = checkpointed(folders)
    active = folders.where("verdict = 'active'")

    declared = checkpointed(_resolve_declared_columns(active))
    catalog = _build_catalog(workspace, sources, declared)
    selected = _resolve_selected_columns(active, catalog)
    resolved = folders.join(declared, "insight_name", "left").join(
        selected, "insight_name", "left"
    )
    return DefinitionAnalysis(
        resolved.withColumn("fault", _first_failed_check(_RESOLUTION_CHECKS)), catalog
    )


def _first_failed_check(checks: Sequence[tuple[str, str, str]]) -> Column:
    cases = (
        f"WHEN {condition} THEN ('{name}' AS problem, {detail} AS detail)"
        for name, condition, detail in checks
    )
    return expr(f"CASE {' '.join(cases)} END")


def _resolve_declared_columns(active: DataFrame) -> DataFrame:
    """Resolve each column list into `(insight_name, declared, list_error)`."""
    entries = run_analyser(
        shapes.extract_column_list_shapes(active), parse_columns
    ).selectExpr(
        "insight_name",
        "place",
        "transform(columns, c -> struct(coalesce(name, c.name) AS name, c.type AS type)) AS columns",
        "coalesce(name || ': ', '') || error AS error",
    )
    column_lists = _combine_fragment_results(entries).withColumnRenamed(
        "columns", "declared"
    )
    duplicate_error = "IF(size(array_distinct(declared.name)) < size(declared), 'a column is declared twice', NULL)"
    return column_lists.selectExpr(
        "insight_name", "declared", f"coalesce(error, {duplicate_error}) AS list_error"
    )


def _build_catalog(
    workspace: Workspace, sources: Sequence[str], declared: DataFrame
) -> Sized:
    """Return `(name, columns, is_source)` for each queryable table. A source shadows an insight of the same name."""
    source_schemas = [
        (name, _describe_schema(workspace.scan_table(name).schema), None)
        for name in sources
    ]
    source_tables = spool_to_dataframe(
        workspace.spark, source_schemas, _ANALYSIS_RESULT_SCHEMA
    )
    tables = source_tables.selectExpr(
        "question AS name", "columns", "true AS is_source"
    ).union(
        declared.where("list_error IS NULL").selectExpr(
            "insight_name", "declared", "false"
        )
    )
    aggregations = expr("max_by(columns, is_source) AS columns"), expr(
        "max(is_source) AS is_source"
    )
    return sized(tables.groupBy(expr("lower(name) AS name")).agg(*aggregations))


def _resolve_selected_columns(active: DataFrame, catalog: Sized) -> DataFrame:
    """Resolve each query into `(insight_name, unknown_table, query_error, selected)`.

    Falls back to analysing the full query when its shapes are inconclusive.
    """
    fragments = run_analyser(
        shapes.extract_query_shapes(active, catalog),
        lambda text: active.sparkSession.sql(text).schema,
    )
    fragments = fragments.withColumn(
        "columns", expr("slice(columns, 1, size(columns) - spare)")
    )
    unknown_table = expr("'`' || min(unknown_table) || '`' AS unknown_table")
    is_inconclusive = expr("bool_or(error IS NOT NULL AND NOT conclusive) AS in_doubt")
    resolved = _combine_fragment_results(
        fragments, unknown_table, is_inconclusive
    ).where("NOT in_doubt")
    resolved = checkpointed(
        resolved.select("insight_name", "unknown_table", "error", "columns")
    )
    fallback_results = _analyse_full_queries(
        active.join(resolved, "insight_name", "left_anti"), catalog
    )
    return resolved.union(fallback_results).withColumnsRenamed(
        {"error": "query_error", "columns": "selected"}
    )


def _combine_fragment_results(
    fragments: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    """Aggregate each insight's fragments into the first `error` and the concatenated `columns` (null on error)."""
    error = expr("min_by(error, place) FILTER (WHERE error IS NOT NULL) AS error")
    columns = expr(
        "flatten(sort_array(collect_list(struct(place, columns))).columns) AS columns"
    )
    return fragments.groupBy("insight_name").agg(error, columns, *extra_aggregations)


def _analyse_full_queries(active: DataFrame, catalog: Sized) -> DataFrame:
    """Analyse each full query against stub tables and return `(insight_name, unknown_table, error, columns)`."""
    tokens = active.selectExpr(
        "insight_name", r"explode(array_distinct(split(lower(query), r'\W+'))) AS name"
    )
    stub_cte = f"'`' || name || '` AS ' || {shapes.build_stub_subquery_sql('columns')}"
    with_clause = expr(
        f"'WITH ' || array_join(sort_array(collect_list({stub_cte})), ', ') AS preamble"
    )
    with_clauses = (
        join_many_to_one(tokens.where("name <> ''"), catalog, ["name"])
        .groupBy("insight_name")
        .agg(with_clause)
    )
    # Wrap the text in a subquery so that Spark cannot execute it as a command.
    wrapped_query = (
        "coalesce(preamble, '') || ' SELECT * FROM (' || query || ')' AS question"
    )
    requests = active.join(with_clauses, "insight_name", "left").selectExpr(
        "insight_name", wrapped_query
    )
    results = run_analyser(requests, lambda text: active.sparkSession.sql(text).schema)
    unknown_table = r"IF(startswith(error, '[TABLE_OR_VIEW_NOT_FOUND]'), regexp_substr(error, r'`\S*`'), NULL)"
    return results.selectExpr(
        "insight_name", f"{unknown_table} AS unknown_table", "error", "columns"
    )


def _find_type_errors(workspace: Workspace, folders: DataFrame) -> DataFrame:
    """Return `(insight_name, type_error)` for the first selected column not assignable to its declared type."""

    def check_type_pair(type_pair: str) -> StructType:
        workspace.check_assignment(*type_pair.split("\n"))
        return StructType()

    column_pairs = folders.where("fault IS NULL").selectExpr(
        "insight_name",
        "selected.type AS types",
        "posexplode(declared) AS (place, target)",
    )
    type_pair_expr = r"types[place] || '\n' || target.type AS question"
    requests = column_pairs.selectExpr(
        "insight_name", "place", "target.name", type_pair_expr
    )
    mismatches = run_analyser(requests, check_type_pair).where("error IS NOT NULL")
    return mismatches.groupBy("insight_name").agg(
        expr("min_by(name || ': ' || error, place) AS type_error")
    )


def run_analyser(df: DataFrame, analyse: Callable[[str], StructType]) -> DataFrame:
    """Call `analyse` once per distinct `question` and join the resulting `columns` or `error` back to each row."""
    spark, df = df.sparkSession, checkpointed(df)

    def analyse_row(row: Row) -> tuple:
        try:
            return row.question, _describe_schema(analyse(row.question)), None
        except (PySparkException, ValueError) as error:
            return (
                row.question,
                None,
                summarize_error(error).partition(" Did you mean")[0],
            )

    requests = df.select("question").dropna().distinct().toLocalIterator()
    with ThreadPoolExecutor(_ANALYSER_THREADS) as pool:
        results = (
            result
            for batch in batched(requests, _ANALYSIS_BATCH_SIZE)
            for result in pool.map(analyse_row, batch)
        )
        result_lookup = sized(
            spool_to_dataframe(spark, results, _ANALYSIS_RESULT_SCHEMA)
        )
    return join_many_to_one(df, result_lookup, ["question"], "left")


def _describe_schema(schema: StructType) -> list[tuple[str, str]]:
    def to_sql_type(dtype: DataType) -> str:
        is_flat = "struct<" not in dtype.simpleString()
        return (
            dtype.simpleString()
            if is_flat
            else StructType().add("x", dtype).toNullable().toDDL().removeprefix("x ")
        )

    return [(column.name.lower(), to_sql_type(column.dataType)) for column in schema]
