"""Validation and parsing of JSON records, one per row. Malformed records never fail a job."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    schema_of_variant,
    when,
)
from pyspark.sql.types import StructType

from insightmill.functions import json_values as J
from insightmill.functions.text import is_blank
from insightmill.operators.execution import with_column_evaluated_once

# Shorter lines are treated as padding rather than records.
MIN_LINE_LENGTH = 5


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation. Rejected rows have a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_json(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Add `record`, the parsed line, and `reason`: 'short_line', 'bad_json' or null. JSON must be valid UTF-8."""
    reason = when(length(column) < MIN_LINE_LENGTH, "short_line").when(
        isnull("record"), "bad_json"
    )
    record = when(is_valid_utf8(column), J.parse_deep_json(col(column)))
    return with_column_evaluated_once(lines, "record", record).withColumn(
        "reason", reason
    )


def validate_key(
    records: DataFrame, key: str | Column, *, numeric_keys: bool = False
) -> DataFrame:
    """Replace `record` with `item_key`, the untrimmed string value of its `key` field.

    For an invalid key, `item_key` is null and `reason` is 'missing_key', 'non_string_key' or
    'blank_key', unless the row already has a reason. `numeric_keys` also accepts numbers, cast to string.
    """
    value = col("_value")
    value_type = schema_of_variant(value)
    key_text = value.cast("string")
    is_allowed_type = (
        J.json_type(value).isin("string", "number")
        if numeric_keys
        else value_type == "STRING"
    )
    reason = (
        when(isnull(value) | is_variant_null(value), "missing_key")
        .when(~is_allowed_type, "non_string_key")
        .when(is_blank(key_text), "blank_key")
    )
    if "reason" in records.columns:
        reason = coalesce("reason", reason)
    extracted_df = with_column_evaluated_once(
        records, "_value", J.member(J.members(col("record")), key)
    )
    validated_df = with_column_evaluated_once(extracted_df, "reason", reason)
    return validated_df.withColumn("item_key", when(isnull("reason"), key_text)).drop(
        "record", "_value"
    )


def split_by_reason(validated_df: DataFrame) -> ValidationResult:
    """Split rows into accepted (null `reason`) and rejected (non-null `reason`)."""
    return ValidationResult(
        validated_df.where("reason IS NULL").drop("reason"),
        validated_df.where("reason IS NOT NULL").drop("record", "item_key"),
    )


def filter_valid_json(lines: DataFrame, column: str = "line_text") -> ValidationResult:
    """Accept lines that meet the minimum length and are strict JSON, adding the parsed `record`."""
    return split_by_reason(validate_json(lines, column))


def filter_valid_key(
    records: DataFrame, key: str | Column, *, numeric_keys: bool = False
) -> ValidationResult:
    """Accept parsed records that have a valid key, adding `item_key`."""
    return split_by_reason(validate_key(records, key, numeric_keys=numeric_keys))


def parse_json_decimal(
    df: DataFrame, column: str, schema: str | StructType
) -> DataFrame:
    """Parse a column of JSON objects into the typed columns of `schema`, dropping rows that are not objects.

    Numbers at any depth are cast directly from their source text to decimals. A value that has the wrong
    JSON type or overflows its column becomes null without affecting other fields.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    json_text = col(column)
    members = col("_found")
    quoted_members = col("_spelled")
    parsed_df = with_column_evaluated_once(
        df, "_found", J.members(J.parse_deep_json(json_text))
    ).where(isnotnull(members))
    parsed_df = with_column_evaluated_once(
        parsed_df, "_spelled", J.members(J.parse_deep_json(J.quote_numbers(json_text)))
    ).drop(column)
    typed_cols = {
        f.name: J.cast_json_value(
            J.member(members, f.name), J.member(quoted_members, f.name), f.dataType
        )
        for f in fields
    }
    return parsed_df.withColumns(typed_cols).drop("_found", "_spelled")
