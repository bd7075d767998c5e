"""Strict, type-aware access to JSON.

`from_json` and `get_json_object` accept single quotes and cannot distinguish `7` from `"7"`. Both matter
here, so text is parsed into Spark's `variant` type, which preserves the JSON type of every value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    create_map,
    expr,
    get,
    isnotnull,
    least,
    length,
    lit,
    map_zip_with,
    nvl2,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StructType,
)

# Matches a complete string (content in group 1) or a number (group 2).
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
# Matches a complete string (group 1) or an oversized digit sequence (first 300 digits in group 2).
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(?<!\d)(\d{300})\d++'
# Spark's JSON parser limits numbers to 1,000 characters and nesting to 1,000 levels. Its length limits for
# member names and strings are halved here so that they are safe for any characters.
_LONGEST_NUMBER = 1_000
_LEVELS_PER_LAYER = 500
_LONGEST_NAME = 24_999
_LONGEST_STRING = 9_999_999
_JSON_STRING_CHAR = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Matches from the end of the previous match through the next bracket outside a string.
_UP_TO_NEXT_BRACKET = r'(?s)\G(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+[\[\]{}]'
# Smaller magnitudes round to zero in every decimal type.
_UNDERFLOW_THRESHOLD = 1e-40
# Variant type name prefix -> JSON type, for every JSON type except number.
_TYPE_PREFIXES = {
    "STR": "string",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


def parse_strict_json(text: Column) -> Column:
    """Parse strict JSON into a variant, or null if invalid. Oversized numbers are truncated but stay numeric."""
    truncated = regexp_replace(text, _STRING_OR_LONG_NUMBER, "$1$2")
    return coalesce(
        try_parse_json(text),
        when(length(text) > _LONGEST_NUMBER, try_parse_json(truncated)),
    )


def parse_deep_json(text: Column) -> Column:
    """Like `parse_strict_json`, for any depth and size. Only long text rejected by the parser takes the slow path.

    The slow path validates the whole input, but replaces values nested over 500 levels deep and strings of
    ten million characters or more with null, and truncates member names to 24,999 characters.
    """
    short_name, short_string = (
        f'"{_JSON_STRING_CHAR}{{0,{max_length}}}+"'
        for max_length in (_LONGEST_NAME, _LONGEST_STRING)
    )
    no_long_name = rf'(?:[^"]++|{short_name}|"{_JSON_STRING_CHAR}*+"(?!\s*+:))*+'
    up_to_long_name = rf'\G({no_long_name}"{_JSON_STRING_CHAR}{{{_LONGEST_NAME}}}+){_JSON_STRING_CHAR}++"'
    truncated = regexp_replace(
        regexp_replace(text, _STRING_OR_LONG_NUMBER, "$1$2"), up_to_long_name, '$1"'
    )
    truncated = regexp_replace(
        truncated,
        rf'\G((?:[^"]++|{short_string})*+)"{_JSON_STRING_CHAR}++"',
        "$1 null ",
    )
    fallback = transform(array(truncated), _parse_by_depth)[0]
    return coalesce(
        try_parse_json(text), when(length(text) > _LONGEST_NUMBER, fallback)
    )


def _parse_by_depth(text: Column) -> Column:
    """Parse JSON in layers of `_LEVELS_PER_LAYER` levels, replacing each valid nested layer with null."""

    def consume_segment(state: Column, segment: Column) -> Column:
        layers = state["layers"]
        start = state["start"]
        end = state["end"] + length(segment)
        is_opening = segment.endswith("[") | segment.endswith("{")
        depth = state["depth"] + when(is_opening, 1).otherwise(-1)
        outer_depth = least(depth, state["depth"])
        at_boundary = (outer_depth > 0) & (outer_depth % _LEVELS_PER_LAYER == 0)
        next_start = end + (~is_opening).cast("int")
        layer_text = concat(layers[0], substr(text, start, next_start - start))
        placeholder = nvl2(try_parse_json(layer_text), lit(" null "), lit("?"))
        after_push = concat(
            array(lit(""), layer_text), F.slice(layers, 2, size(layers))
        )
        after_pop = concat(
            array(concat(get(layers, 1), placeholder)), F.slice(layers, 3, size(layers))
        )
        return struct(
            when(at_boundary & is_opening, after_push)
            .when(at_boundary, after_pop)
            .otherwise(layers)
            .alias("layers"),
            when(at_boundary, next_start).otherwise(start).alias("start"),
            end.alias("end"),
            depth.alias("depth"),
        )

    def finish(state: Column) -> Column:
        outermost = concat(state["layers"][0], substr(text, state["start"]))
        return when(state["depth"] == 0, try_parse_json(outermost))

    initial_state = expr(
        "named_struct('layers', array(''), 'start', 1, 'end', 0, 'depth', 0)"
    )
    return aggregate(
        regexp_extract_all(text, lit(_UP_TO_NEXT_BRACKET), 0),
        initial_state,
        consume_segment,
        finish,
    )


def members(value: Column) -> Column:
    """Return the members of a JSON object as `map<string,variant>`, or null for any other value."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as `array<variant>`, or null for any other value."""
    return value.try_cast("array<variant>")


def parse_object(text: Column) -> Column:
    """Parse text into a map of members, or null if it is not a strict JSON object."""
    return members(parse_strict_json(text))


def member(object_members: Column, name: str | Column) -> Column:
    """Look up a member by exact name, which may vary per row. JSON null is distinct from SQL null."""
    return try_element_at(object_members, lit(name))


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null', or SQL null for a missing value."""
    type_map = create_map(
        *(lit(text) for pair in _TYPE_PREFIXES.items() for text in pair)
    )
    type_name = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return when(isnotnull(value), coalesce(type_name, lit("number")))


def string_value(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def string_elements(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or an empty array for any other value."""
    strings = array_compact(transform(array_elements(value), string_value))
    return coalesce(strings, array().cast("array<string>"))


def quote_numbers(text: Column) -> Column:
    """Wrap every JSON number in quotes so that parsing does not lose precision."""
    return regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')


def cast_json_value(
    value: Column, quoted_value: Column, target_type: DataType
) -> Column:
    """Recursively cast a JSON value to `target_type`. Only the parts that cannot be cast become null.

    `quoted_value` is the same value parsed from the output of `quote_numbers`. Types come from `value` and
    digits from `quoted_value`, so decimals never lose precision through an intermediate double.
    """
    if isinstance(target_type, StructType):
        value_members = members(value)
        quoted_members = members(quoted_value)
        fields = [
            cast_json_value(
                member(value_members, f.name),
                member(quoted_members, f.name),
                f.dataType,
            ).alias(f.name)
            for f in target_type
        ]
        return when(isnotnull(value_members), struct(*fields))
    if isinstance(target_type, ArrayType):
        return zip_with(
            array_elements(value),
            array_elements(quoted_value),
            lambda v, q: cast_json_value(v, q, target_type.elementType),
        )
    if isinstance(target_type, MapType):
        return map_zip_with(
            members(value),
            members(quoted_value),
            lambda _, v, q: cast_json_value(v, q, target_type.valueType),
        )
    if isinstance(target_type, NumericType):
        is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        return when(is_number, _cast_number(quoted_value.cast("string"), target_type))
    if isinstance(target_type, BooleanType):
        return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))
    return string_value(value).try_cast(target_type)


def _cast_number(number_text: Column, target_type: NumericType) -> Column:
    if not isinstance(target_type, DecimalType):
        return number_text.try_cast(target_type)
    # Flush tiny values to zero: rescaling one such as 1e-999999999 would compute a huge power of ten.
    underflows = F.abs(number_text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    return when(underflows, lit("0")).otherwise(number_text).try_cast(target_type)
