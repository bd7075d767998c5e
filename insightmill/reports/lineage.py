"""Column-level lineage from each insight column to the source columns it is derived from.

The identifiers in each select expression are joined to the columns of the tables that the query reads, and
the resulting edges are followed through upstream insights to the sources. Columns used only to filter, join
or group are excluded. Identifiers are matched without scope resolution, so lineage is over-approximated for
ambiguous queries: an identifier that could refer to several columns is attributed to all of them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    forall,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from insightmill.functions import sql_text
from insightmill.functions.text import quoted, sql_string_literal
from insightmill.operators import graph
from insightmill.operators.execution import (
    Sized,
    checkpointed,
    sized,
    with_column_evaluated_once,
)
from insightmill.operators.joins import join_many_to_one
from insightmill.plans.dry_run import run_analyser, analyse_definitions
from insightmill.sources.workspace import Workspace

_SET_OPERATORS = "union|intersect|except|minus"
_LATER_CLAUSES = (
    f"where|group|having|window|order|sort|cluster|distribute|limit|{_SET_OPERATORS}"
)
_SELECT = r"\bselect\b(?:\s+(?:distinct|all)\b)?"
_SELECT_LIST = sql_text.build_until_keyword_pattern(f"from|{_SET_OPERATORS}")
_IDENTIFIER = r"(?:[\p{L}\w]++|`[^`]*+`)"
_IDENTIFIER_LIST = rf"\(\s*{_IDENTIFIER}\s*(?:,\s*{_IDENTIFIER}\s*)*+\)"
# Captures an expression's output column name: its alias, or the last field of a dotted path.
_ALIAS = rf"(?:[\p{{L}}\w](?<!\band|\bor|\bnot)\s|[)\]`.])\s*({_IDENTIFIER})\s*\z"
# Matches syntax that introduces names without a trailing alias: alias lists, generated columns, named windows.
_COLUMN_ALIAS_LIST = (
    rf"\bas\s*{_IDENTIFIER_LIST}|{_IDENTIFIER_LIST}\s*as\s*\(|(?:\)|\b(?:from|join)\s+{_IDENTIFIER})\s*(?:as\s+)?{_IDENTIFIER}\s*{_IDENTIFIER_LIST}"
    r"|\b(?:lateral|pivot|unpivot)\b|\bwindow\s+\w+\s+as\b|\|>"
)
_ORIGINS_TYPE = "array<struct<table: string, column: string, problem: string>>"


def trace_columns(
    workspace: Workspace, listing: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Trace each column of a release's active definitions to its source columns.

    Returns `(insight_name, column_name, source_table, source_column, problem)`.

    Queries may read the workspace tables in `sources`, other insights, and tables in other databases, which
    are reported by qualified name. Nothing is built, and no source data is read. If a query renames columns
    by position, as a union in a subquery does, each output column is attributed to every referenced column.

    A column with no source, such as a count or a constant, gets one row with null source fields. If tracing
    fails for a column or anything upstream of it, the column gets a row whose `problem` gives the location
    and cause. If the column list itself is unreadable, that row has a null `column_name`.
    """
    analysed, catalog = analyse_definitions(workspace, listing, sources)
    normalised_query = lower(sql_text.strip_comments_and_strings(col("query")))
    code = regexp_replace(
        normalised_query, r"\bis\s+(?:not\s+)?distinct\s+from\b", "="
    ).alias("code")
    active = analysed.where("verdict = 'active'").select(
        "insight_name", "declared", "selected", "fault", code
    )
    active = checkpointed(active)
    valid_queries = active.where("fault IS NULL")

    resolved_references = _extract_column_references(valid_queries).join(
        _readable_columns(valid_queries, catalog), ["insight_name", "mention"]
    )
    direct_lineage = resolved_references.groupBy("insight_name", "place").agg(
        expr(
            "collect_set(struct(table, column, string(NULL) AS problem)) FILTER (WHERE is_source) AS own"
        ),
        expr(
            "collect_set(table || '.' || column) FILTER (WHERE NOT is_source) AS needs"
        ),
    )
    columns = active.selectExpr(
        "insight_name", "fault", "posexplode_outer(declared.name) AS (place, column)"
    )
    error_origin_sql = f"CAST(array((NULL, NULL, insight_name || ': ' || fault.detail)) AS {_ORIGINS_TYPE})"
    nodes = columns.join(direct_lineage, ["insight_name", "place"], "left").selectExpr(
        "concat_ws('.', lower(insight_name), column) AS node",
        f"IF(fault IS NULL, coalesce(own, array()), {error_origin_sql}) AS own",
        "coalesce(needs, array()) AS needs",
    )
    lineage = graph.evaluate_topologically(
        nodes,
        lambda origins, upstream_origins: array_union(
            origins, flatten(upstream_origins)
        ),
    )
    return lineage.selectExpr(
        "split(node, '[.]', 2) AS target", "value", "explode_outer(value) AS origin"
    ).selectExpr(
        "target[0] AS insight_name",
        "get(target, 1) AS column_name",
        "origin.table AS source_table",
        "origin.column AS source_column",
        "IF(value IS NULL, 'it is computed from a cycle of insights', origin.problem) AS problem",
    )


def with_source_null_counts(workspace: Workspace, lineage: DataFrame) -> DataFrame:
    """Add `source_rows` and `source_nulls`, which show where a column's missing values come from."""
    lineage = checkpointed(lineage)

    def count_nulls(table: str) -> DataFrame:
        df = workspace.scan_table(table)
        null_counts_sql = ", ".join(
            f"{sql_string_literal(name.lower())}, count_if({quoted(name)} IS NULL)"
            for name in df.columns
        )
        counts = df.selectExpr(
            "count(*) AS source_rows", f"map({null_counts_sql}) AS nulls"
        )
        return counts.selectExpr(
            f"{sql_string_literal(table)} AS source_table",
            "source_rows",
            "explode(nulls)",
        )

    tables = [
        row[0] for row in lineage.select("source_table").dropna().distinct().collect()
    ]
    empty_profile = lineage.where("false").selectExpr(
        "source_table", "0L AS source_rows", "source_column", "0L AS source_nulls"
    )
    profile = reduce(
        DataFrame.union,
        map(count_nulls, filter(workspace.in_catalog, tables)),
        empty_profile,
    )
    joined = join_many_to_one(
        lineage, sized(profile), ["source_table", "source_column"], "left"
    )
    return joined.select(*lineage.columns, "source_rows", "source_nulls")


def _readable_columns(queries: DataFrame, catalog: Sized) -> DataFrame:
    """Return `(insight_name, table, column, is_source, mention)` for each way a query can reference an input column."""
    from_clauses = _extract_matches(
        col("code"),
        rf"\bfrom\b(?=({sql_text.build_until_keyword_pattern(_LATER_CLAUSES)}))",
    )
    from_items = flatten(
        transform(
            from_clauses,
            lambda text: coalesce(sql_text.split_list_items(text), split(text, ",")),
        )
    )
    code_with_joins = translate(concat_ws(" join ", "code", from_items), "(`", " ")
    table_names = array_distinct(sql_text.extract_table_names(code_with_joins))
    table_references = queries.select(
        "insight_name", "code", explode(table_names).alias("name")
    )
    qualified_references = table_references.where("contains(name, '.')").selectExpr(
        "*", "name AS question", "true AS is_source"
    )
    external_tables = run_analyser(
        qualified_references, lambda name: queries.sparkSession.table(name).schema
    )
    tables = join_many_to_one(table_references, catalog, ["name"]).unionByName(
        external_tables, allowMissingColumns=True
    )

    table_aliases_sql = r"regexp_extract_all(code, r'\b' || bare || r'`?(?=\s+(?:as\s+)?`?([\p{L}\w]+))')"
    columns = tables.withColumn("bare", substring_index("name", ".", -1)).selectExpr(
        "*",
        "name AS table",
        f"array_append({table_aliases_sql}, bare) AS labels",
        "explode(columns.name) AS column",
    )
    references_sql = "explode(concat(array('*', column), transform(labels, label -> label || '.' || column))) AS mention"
    return columns.selectExpr(
        "insight_name", "table", "column", "is_source", references_sql
    )


def _extract_column_references(queries: DataFrame) -> DataFrame:
    """Return `(insight_name, place, mention)` for each identifier an output column references, directly or via aliases."""
    code, items = col("code"), col("items")
    outer_select_lists = F.filter(
        _extract_matches(
            code, f"{_SELECT}({_SELECT_LIST})|{sql_text.BRACKETED_PATTERN}"
        ),
        lambda text: text != "",
    )
    all_select_lists = _extract_matches(code, f"{_SELECT}(?=({_SELECT_LIST}))")
    set_operator_pattern = lit(rf"\b(?:{_SET_OPERATORS})\b")
    top_level_code = regexp_replace(code, f"(?s){sql_text.BRACKETED_PATTERN}", " ")
    query_structure = struct(
        transform(
            outer_select_lists, lambda text: sql_text.split_list_items(text)
        ).alias("branches"),
        flatten(
            transform(all_select_lists, lambda text: sql_text.split_list_items(text))
        ).alias("items"),
        regexp_count(code, set_operator_pattern).alias("operators"),
        (code.rlike(_COLUMN_ALIAS_LIST) | top_level_code.contains("(")).alias(
            "renames"
        ),
        code.rlike(r"\(\s*(?:select|with|from)\b").alias("nested"),
    )
    parsed = queries.select(
        "insight_name", "code", "selected", inline(array(query_structure))
    )

    def parse_alias(item: Column) -> Column:
        name = translate(regexp_extract(item, _ALIAS, 1), "`", "")
        return struct(name.alias("name"), _extract_identifiers(item).alias("reads"))

    is_star = r"item RLIKE r'\*\s*\z'"
    branches_aligned = f"forall(branches, list -> size(list) = size(selected) AND NOT exists(list, item -> {is_star}))"
    can_match_by_position = expr(
        f"size(branches) = operators + 1 AND {branches_aligned}"
    )
    # With star expansion, only the analyser knows the column positions. It names each column after its source or alias.
    all_items_named = forall(
        items,
        lambda item: item.rlike(
            rf"\A\s*(?:{_IDENTIFIER}\.)?(?:\*|{_IDENTIFIER})\s*\z|\bas\s+{_IDENTIFIER}\s*\z"
        ),
    )
    direct_references = (
        when(col("renames") | items.isNull(), _extract_identifiers(code))
        .when(
            can_match_by_position,
            _extract_identifiers(
                expr("array_join(transform(branches, list -> list[place]), ',')")
            ),
        )
        .when((col("operators") == 0) & all_items_named, array("output"))
        .otherwise(_extract_identifiers(code))
    )
    expanded_structs = transform(
        _extract_matches(code, rf"({_IDENTIFIER})\.\*"),
        lambda name: translate(name, "`", ""),
    )
    initial_references = array_union(direct_references, expanded_structs)
    with_aliases = with_column_evaluated_once(
        parsed, "aliases", coalesce(transform(items, parse_alias), array())
    )
    columns = with_aliases.select(
        "*", posexplode("selected.name").alias("place", "output")
    ).withColumn("first", initial_references)
    expand_aliases_sql = "array_union(seen, flatten(filter(aliases, a -> array_contains(seen, a.name)).reads))"
    transitive_references_sql = f"aggregate(aliases, CAST(first AS array<string>), (seen, turn) -> {expand_aliases_sql})"
    return columns.selectExpr(
        "insight_name", "place", f"explode({transitive_references_sql}) AS mention"
    )


def _extract_identifiers(text: Column) -> Column:
    """Extract candidate column references from SQL text, skipping function names, aliases and types.

    `a.b` may be a field of the struct `a` or a column of the table `a`. In a `nested` query, `a` may also
    be a subquery, so `b` may be a column of any table. `*` matches every column.
    """
    paths = array_remove(
        _extract_matches(
            text,
            rf"\bas\s+{_IDENTIFIER}|{_IDENTIFIER}\(|({_IDENTIFIER}(?:\.{_IDENTIFIER})?)",
        ),
        "",
    )

    def candidate_names(path: Column) -> Column:
        unquoted = translate(path, "`", "")
        column_name = when(col("nested"), substring_index(unquoted, ".", -1)).otherwise(
            unquoted
        )
        return array(unquoted, substring_index(unquoted, ".", 1), column_name)

    star = when(sql_text.has_star_expansion(text), lit(["*"])).otherwise(array())
    return array_union(flatten(transform(paths, candidate_names)), star)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"(?s){pattern}"), 1)
