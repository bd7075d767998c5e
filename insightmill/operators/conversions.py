"""Convert rows to the two formats served to lookup clients: all strings, or the API's supported types."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from insightmill.functions.text import quoted, sql_string_literal

# By default, Spark's JSON writer truncates timestamps to milliseconds.
JSON_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
NESTED_TYPES = (ArrayType, MapType, StructType)


class UnsupportedColumn(ValueError):
    """Raised when the lookup API does not support a column's type."""


def find_column(schema: StructType, name: str | None) -> StructField | None:
    """Return the field matching `name` case-insensitively, or None."""
    return next(
        (
            column
            for column in schema
            if name is not None and column.name.lower() == name.lower()
        ),
        None,
    )


def stringify_rows(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast all columns not in `keep` to strings. Nulls are preserved, nested values become JSON, and binary hex."""
    return df.selectExpr(
        *(
            quoted(f.name) if f.name in keep else f"{as_text(f)} AS {quoted(f.name)}"
            for f in df.schema
        )
    )


def sort_key(schema: StructType) -> str:
    """Return a SQL expression that sorts rows by every column, nulls first. Maps and variants compare as strings."""
    unorderable_pattern = re.compile(r"\b(map<|variant\b)")
    columns = (
        (
            as_text(f)
            if unorderable_pattern.search(f.dataType.simpleString())
            else quoted(f.name)
        )
        for f in schema
    )
    return (
        f"struct({', '.join(f'{column} AS c{i}' for i, column in enumerate(columns))})"
    )


def as_text(column: StructField) -> str:
    """Return a SQL expression for the column's canonical string form, used in responses and as a lookup key."""
    name = quoted(column.name)
    if isinstance(column.dataType, NESTED_TYPES):
        options = {**JSON_TIME_FORMATS, "ignoreNullFields": "false"}
        return f"to_json({name}, map({', '.join(sql_string_literal(t) for pair in options.items() for t in pair)}))"
    if isinstance(column.dataType, BinaryType):
        return f"hex({name})"
    if isinstance(column.dataType, (TimestampType, TimestampNTZType)):
        seconds, fraction = (
            f"split_part(CAST({name} AS string), '.', {part})" for part in (1, 2)
        )
        return f"{seconds} || '.' || rpad({fraction}, 6, '0')"
    if isinstance(column.dataType, (FloatType, DoubleType)):
        # Normalize -0.0: it equals 0.0, so both must produce the same string.
        return f"CAST(IF({name} = 0, abs({name}), {name}) AS string)"
    # Unlike CAST, TRY_CAST formats decimals without scientific notation regardless of the session's ANSI mode.
    return f"TRY_CAST({name} AS string)"


def project_api_types(df: DataFrame, key: str) -> DataFrame:
    """Cast integral columns to `bigint` and fractional columns to `double`, and drop rows with a null key.

    Strings, booleans and flat arrays of these types are also supported. Any other type raises `UnsupportedColumn`.
    """
    casts = [
        f"CAST({quoted(f.name)} AS {_resolve_api_type(f)}) AS {quoted(f.name)}"
        for f in df.schema
    ]
    return df.where(isnotnull(quoted(key))).selectExpr(*casts)


def _resolve_api_type(column: StructField) -> str:
    is_array = isinstance(column.dataType, ArrayType)
    scalar_type = column.dataType.elementType if is_array else column.dataType
    for spark_type, api_type in (
        (IntegralType, "bigint"),
        (FractionalType, "double"),
        (StringType, "string"),
        (BooleanType, "boolean"),
    ):
        if isinstance(scalar_type, spark_type):
            return f"array<{api_type}>" if is_array else api_type
    raise UnsupportedColumn(
        f"column {column.name!r} has type {column.dataType.simpleString()}, which the lookup API cannot serve"
    )
