"""Decompose definitions into shared shapes so that each distinct shape is analysed only once.

Thousands of definitions differ in their tables, thresholds and columns, but are built from a small set of
expressions and types. A shape is one such fragment, rewritten as standalone analyser input (the `question`
column) and normalised to remove names and literals that cannot affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    forall,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    trim,
    when,
)

from insightmill.functions import sql_text
from insightmill.operators.execution import (
    Sized,
    checkpointed,
    with_column_evaluated_once,
)
from insightmill.operators.joins import join_many_to_one

# Keywords that start a new clause.
_CLAUSE_KEYWORDS = (
    "from|join|inner|left|right|full|cross|semi|anti|natural|on|using|lateral|pivot|unpivot|where|group|with"
    "|having|window|qualify|union|intersect|except|minus|order|sort|cluster|distribute|limit|offset"
)
# Constructs that make fragments depend on each other: subqueries, generators, grouping sets and pipe syntax.
_NON_DECOMPOSABLE_PATTERN = (
    r"(?!\A)\b(?:select|table|all|rollup|cube|grouping\w*|\w*explode\w*|inline\w*|stack|json_tuple|identifier)\b"
    r"|\( ?from\b|\|>|;"
)
_CLAUSE_BODY_PATTERN = sql_text.build_until_keyword_pattern(_CLAUSE_KEYWORDS)
_IDENTIFIER_PATTERN = rf"(?!(?:{_CLAUSE_KEYWORDS})\b)[a-z_]\w*+"
_TABLE_PATTERN = rf"{_IDENTIFIER_PATTERN}(?: (?:as )?{_IDENTIFIER_PATTERN})?"
_JOIN_PATTERN = rf" ?(?:(?:left|right|full)(?: outer)? |inner )?join {_TABLE_PATTERN} on\b{_CLAUSE_BODY_PATTERN}"
_SIMPLE_QUERY_PATTERN = (
    rf"(?s)\Aselect\b(?! distinct\b)({_CLAUSE_BODY_PATTERN})(from {_TABLE_PATTERN}(?:{_JOIN_PATTERN})*+) ?"
    rf"(?:where\b({_CLAUSE_BODY_PATTERN}))?(?:group by\b({_CLAUSE_BODY_PATTERN}))?\z"
)
_TABLE_REFERENCE_PATTERN = rf"(?s)\b(?:from|join) ({_IDENTIFIER_PATTERN})(?: (?:as )?({_IDENTIFIER_PATTERN}))?(?: on\b({_CLAUSE_BODY_PATTERN}))?"
_SIMPLE_COLUMN_DEF_PATTERN = r"(?s)\A\s*([a-z_]\w*)\s+([a-z].*?)\s*\z"


def extract_column_list_shapes(definitions_df: DataFrame) -> DataFrame:
    """Return `(insight_name, place, name, question)` for each column in `ddl`; `question` depends only on its type.

    If any column definition is not of the form `name type`, the whole list becomes one shape with a null `name`.
    """

    def to_type_shape(entry: Column) -> Column:
        name, data_type = (
            regexp_extract(entry, _SIMPLE_COLUMN_DEF_PATTERN, group) for group in (1, 2)
        )
        return struct(
            name.alias("name"), concat(lit("value "), data_type).alias("question")
        )

    entries_df = with_column_evaluated_once(
        definitions_df, "entries", sql_text.split_list_items(lower("ddl"), "(<", ")>")
    )
    is_simple = (size("entries") > 0) & forall(
        "entries", lambda entry: entry.rlike(_SIMPLE_COLUMN_DEF_PATTERN)
    )
    fallback_shape = expr("array(struct(string(NULL) AS name, lower(ddl) AS question))")
    shapes = posexplode(
        when(is_simple, transform("entries", to_type_shape)).otherwise(fallback_shape)
    )
    return entries_df.select("insight_name", shapes.alias("place", "shape")).select(
        "insight_name", "place", "shape.*"
    )


def extract_query_shapes(definitions_df: DataFrame, catalog: Sized) -> DataFrame:
    """Return `(insight_name, unknown_table, place, question, spare, conclusive)` per fragment of each simple `query`.

    A simple query selects from joined `catalog` tables, with optional WHERE and GROUP BY; other queries yield no rows.
    There is one fragment per condition, and one per select expression together with the grouping keys. If all
    fragments are valid, so is the query, and its schema is their columns minus the last `spare` of each. A fragment's
    error applies to the query only if it is `conclusive`; otherwise it may just reference another fragment's alias.
    """
    queries_df = checkpointed(_parse_simple_queries(definitions_df))
    fragments_df = (
        repartition_for_parallelism(queries_df)
        .join(_resolve_table_references(queries_df, catalog), "insight_name")
        .select(
            "insight_name",
            "tables",
            expr(
                "get(filter(tables, t -> t.columns IS NULL), 0).name AS unknown_table"
            ),
            posexplode(
                concat(_build_condition_fragments(), _build_select_fragments())
            ).alias("place", "part"),
        )
    )
    tokenized_df = fragments_df.selectExpr(
        "*",
        r"split(lower(part.head || ' ' || part.tail), r'\W+') AS words",
        r"regexp_extract_all(lower(part.head || ' ' || part.tail), r'(?<![\w.])\w+', 0) AS unqualified",
    )
    used_columns_template = (
        r"filter(t.columns, c -> array_contains({}, c.name) OR c.name RLIKE r'\W')"
    )
    uses_alias_sql = "array_contains(unqualified, t.label)"
    used_tables_sql = f"filter(slice(tables, 1, part.visible), t -> {uses_alias_sql} OR size({used_columns_template.format('unqualified')}) > 0)"
    stub_join_sql = f"' JOIN ' || {build_stub_subquery_sql(used_columns_template.format('words'))} || IF({uses_alias_sql}, ' AS ' || t.label, '')"
    from_clause_sql = f"' FROM (SELECT 1)' || array_join(transform({used_tables_sql}, t -> {stub_join_sql}), '')"
    shape_sql = f"IF(unknown_table IS NULL, 'SELECT ' || part.head || {from_clause_sql} || part.tail, NULL) AS question"
    return tokenized_df.selectExpr(
        "insight_name",
        "unknown_table",
        "place",
        shape_sql,
        "part.spare",
        "part.conclusive",
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism: definitions are small but CPU-heavy, and Spark sizes tasks by bytes."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "insight_name"
    )


def build_stub_subquery_sql(columns: str) -> str:
    """Return a SQL expression that renders an array of `(name, type)` as a subquery with those columns."""
    null_casts_sql = f"transform({columns}, c -> 'CAST(NULL AS ' || c.type || ') AS `' || replace(c.name, '`', '``') || '`')"
    return f"'(SELECT ' || coalesce(nullif(array_join({null_casts_sql}, ', '), ''), '1') || ')'"


def _parse_simple_queries(definitions_df: DataFrame) -> DataFrame:
    """Split each simple query into its clauses: `(insight_name, items, joins, condition, keys)`."""
    query_text = col("text")
    normalised_df = with_column_evaluated_once(
        definitions_df, "text", sql_text.normalise_query(col("query"))
    )
    stripped_text = sql_text.strip_comments_and_strings(query_text)
    select_list, joins, condition, group_keys = (
        regexp_extract(query_text, _SIMPLE_QUERY_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    clauses = struct(
        sql_text.split_list_items(select_list).alias("items"),
        joins.alias("joins"),
        condition.alias("condition"),
        transform(sql_text.split_list_items(group_keys), lambda key: trim(key)).alias(
            "keys"
        ),
    )
    decomposable_df = normalised_df.where(
        ~stripped_text.rlike(_NON_DECOMPOSABLE_PATTERN)
        & ~sql_text.has_star_expansion(stripped_text)
    )
    is_valid_key_sql = r"key RLIKE r'\A[a-z_]' OR key RLIKE r'\A\d+\z' AND try_cast(key AS int) BETWEEN 1 AND size(items)"
    clauses_df = decomposable_df.select("insight_name", inline(array(clauses)))
    return clauses_df.where(
        f"size(items) > 0 AND forall(keys, key -> {is_valid_key_sql})"
    )


def _resolve_table_references(queries_df: DataFrame, catalog: Sized) -> DataFrame:
    """Return `(insight_name, tables)`: each table's `name`, `label`, join `condition` and catalog `columns`, in order."""
    fields = enumerate(("name", "label", "condition"), 1)
    table_refs = arrays_zip(
        *(
            regexp_extract_all("joins", lit(_TABLE_REFERENCE_PATTERN), n).alias(name)
            for n, name in fields
        )
    )
    references_df = queries_df.select("insight_name", posexplode(table_refs)).select(
        "insight_name", "pos", "col.*"
    )
    resolved_df = join_many_to_one(
        references_df, catalog.select("name", "columns"), ["name"], "left"
    )
    table_struct_sql = (
        "struct(pos, name, IF(label = '', name, label) AS label, condition, columns)"
    )
    return (
        repartition_for_parallelism(resolved_df)
        .groupBy("insight_name")
        .agg(expr(f"sort_array(collect_list({table_struct_sql})) AS tables"))
    )


def _build_fragment(
    head: Column,
    tail: Column,
    visible_table_count: Column,
    extra_column_count: Column,
    is_conclusive: Column,
) -> Column:
    """Build a fragment: the SQL before and after its FROM clause, with the first `visible_table_count` tables in scope."""
    fields = {
        "head": head,
        "tail": tail,
        "visible": visible_table_count,
        "spare": extra_column_count,
        "conclusive": is_conclusive,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_condition_fragments() -> Column:
    """Build a fragment per ON or WHERE condition. Each follows a dummy join so no token is parsed as a table alias."""

    def to_fragment(
        keyword: str, condition: Column, visible_table_count: Column
    ) -> Column:
        tail = concat(
            lit(f" JOIN (SELECT 1) {keyword} "),
            trim(sql_text.mask_comparison_literals(condition)),
        )
        return _build_fragment(lit("1"), tail, visible_table_count, lit(1), lit(True))

    joined_tables = expr("slice(tables, 2, size(tables))")
    join_fragments = transform(
        joined_tables,
        lambda table: to_fragment("ON", table["condition"], table["pos"] + 1),
    )
    where_fragment = to_fragment("ON true WHERE", col("condition"), size("tables"))
    return when(col("condition") == "", join_fragments).otherwise(
        concat(join_fragments, array(where_fragment))
    )


def _build_select_fragments() -> Column:
    """Build a fragment per select expression.

    Without GROUP BY the select list is not split, because one aggregate restricts what the other expressions may be.
    """
    ordinal_items_sql = "array_join(transform(keys, key -> coalesce(trim(get(items, try_cast(key AS int) - 1)), '1')), ', ')"
    heads_sql = f"IF(size(keys) = 0, array(array_join(items, ',')), transform(items, i -> trim(i) || ', ' || {ordinal_items_sql}))"
    renumbered_keys_sql = "transform(keys, (key, n) -> IF(try_cast(key AS int) IS NULL, key, string(n + 2)))"
    tail = expr(
        f"IF(size(keys) = 0, '', ' GROUP BY ' || array_join({renumbered_keys_sql}, ', '))"
    )
    may_have_alias_sql = r"trim(item) NOT RLIKE r'(\)|\x27|\A[\w.]+|\.\w+|[ (]\d+)\z'"
    is_conclusive = expr(
        f"size(keys) = 0 OR NOT exists(items, item -> {may_have_alias_sql})"
    )
    return transform(
        expr(heads_sql),
        lambda head: _build_fragment(
            head, tail, size("tables"), size("keys"), is_conclusive
        ),
    )
