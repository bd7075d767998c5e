"""The schema of the lookup API, derived from the declared column lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lower, transform, when

from insightmill.functions.column_lists import to_api_type
from insightmill.operators.execution import with_column_evaluated_once
from insightmill.plans import definitions
from insightmill.plans.lookups import METHOD_PREFIX

# Valid user-defined GraphQL names, and the type names reserved in every schema.
_GRAPHQL_NAME_PATTERN = r"r'\A(?!__)[A-Za-z_]\w*\z'"
_RESERVED_TYPE_NAMES = (
    "Boolean",
    "Float",
    "ID",
    "Int",
    "Mutation",
    "Query",
    "String",
    "Subscription",
)


def _with_api_fields(listing: DataFrame) -> DataFrame:
    """Return one row per column list, with `fields` holding its entries and their `api_type`."""
    keys_df = definitions.extract_settings(listing, "insight_key")

    def add_api_type(entry):
        non_null_suffix = when(
            entry["column_name"] == lower("insight_key"), "!"
        ).otherwise("")
        return entry.withField(
            "api_type", concat(to_api_type(entry["declared_type"]), non_null_suffix)
        )

    columns_df = definitions.parse_declared_columns(listing).join(
        keys_df, "insight_name", "left"
    )
    return with_column_evaluated_once(
        columns_df, "fields", transform("entries", add_api_type)
    ).select("insight_name", "fields")


def derive_api_columns(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, column_no, column_name, declared_type, api_type)` for every declared column.

    `api_type` is null if the API does not support the column's type, and ends in '!' for the lookup key.
    """
    fields_df = _with_api_fields(listing).selectExpr(
        "insight_name", "posexplode(fields) AS (place, field)"
    )
    return fields_df.selectExpr("insight_name", "place + 1 AS column_no", "field.*")


def render_graphql_types(listing: DataFrame) -> DataFrame:
    """Render the GraphQL `type_definition` and `query_field` for each insight.

    If validation fails, both are null and `obstacle` holds the reason: 'unsupported_type', 'no_key', or,
    for invalid GraphQL, 'bad_type_name', 'bad_field_name' or 'repeated_field'.
    """
    fields_df = _with_api_fields(listing).selectExpr(
        "insight_name",
        "transform(fields, f -> f.column_name || ': ' || f.api_type) AS lines",
        "try_element_at(filter(lines, line -> endswith(line, '!')), 1) AS key_line",
        f"""CASE WHEN exists(fields, f -> f.api_type IS NULL) THEN 'unsupported_type'
                 WHEN key_line IS NULL THEN 'no_key'
                 WHEN insight_name NOT RLIKE {_GRAPHQL_NAME_PATTERN} OR insight_name IN {_RESERVED_TYPE_NAMES} THEN 'bad_type_name'
                 WHEN exists(fields, f -> f.column_name NOT RLIKE {_GRAPHQL_NAME_PATTERN}) THEN 'bad_field_name'
                 WHEN size(array_distinct(fields.column_name)) < size(fields) THEN 'repeated_field' END AS obstacle""",
    )
    type_definition = (
        r"'type ' || insight_name || ' {\n' || array_join(lines, '\n') || '\n}\n'"
    )
    query_field = (
        f"'{METHOD_PREFIX}' || insight_name || '(' || key_line || '): ' || insight_name"
    )
    return fields_df.selectExpr(
        "insight_name",
        f"IF(obstacle IS NULL, {type_definition}, NULL) AS type_definition",
        f"IF(obstacle IS NULL, {query_field}, NULL) AS query_field",
        "obstacle",
    )
