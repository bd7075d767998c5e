"""Parse column lists (`name type, name type, ...`) and map their declared types to lookup API types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from insightmill.functions.text import WHITE_SPACE, is_blank

# Declared types supported by the lookup API, mapped to their API type names.
API_TYPES = {
    "string": "String",
    "smallint": "Int",
    "int": "Int",
    "bigint": "Int",
    "float": "Float",
    "double": "Float",
    "decimal": "Float",
    "boolean": "Boolean",
}

_NAME_AND_TYPE_PATTERN = rf"(?s)([^{WHITE_SPACE}]+)(.*)"


def split_outside_brackets(text: Column) -> Column:
    """Split at the commas outside () and <>, so that `decimal(18, 4)` and structs stay whole."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        current_part = state["piece"]
        parts = state["done"]
        is_separator = (token == ",") & (depth == 0)
        depth_delta = (
            when(token.isin("(", "<"), 1).when(token.isin(")", ">"), -1).otherwise(0)
        )
        return struct(
            greatest(depth + depth_delta, lit(0)).alias("depth"),
            when(is_separator, "")
            .otherwise(concat(current_part, token))
            .alias("piece"),
            when(is_separator, concat(parts, array(current_part)))
            .otherwise(parts)
            .alias("done"),
        )

    tokens = regexp_extract_all(text, lit("[()<>,]|[^()<>,]+"), 0)
    initial_state = expr(
        "named_struct('depth', 0, 'piece', '', 'done', CAST(array() AS array<string>))"
    )
    return aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: concat(state["done"], array(state["piece"])),
    )


def parse_column_entries(text: Column) -> Column:
    """Parse a column list into `(column_name, declared_type)` structs, lowercased and with whitespace removed."""

    def parse_entry(entry: Column) -> Column:
        name, raw_type = (
            regexp_extract(entry, _NAME_AND_TYPE_PATTERN, group) for group in (1, 2)
        )
        declared_type = regexp_replace(raw_type, f"[{WHITE_SPACE}]", "")
        return struct(name.alias("column_name"), declared_type.alias("declared_type"))

    entries = F.filter(
        split_outside_brackets(lower(text)), lambda entry: ~is_blank(entry)
    )
    return transform(entries, parse_entry)


def to_api_type(declared_type: Column) -> Column:
    """Map a type from `parse_column_entries` to its API type name, or null if it is unsupported."""
    type_map = create_map(*(lit(text) for pair in API_TYPES.items() for text in pair))
    base_type = regexp_replace(declared_type, r"\Adecimal\(.*\)\z", "decimal")
    element_type = regexp_extract(declared_type, r"\Aarray<(.*)>\z", 1)
    list_type = concat(lit("["), try_element_at(type_map, element_type), lit("]"))
    return coalesce(try_element_at(type_map, base_type), list_type)
