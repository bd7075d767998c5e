"""Archive query results as CSV files under `<name>/YYYY-MM-DD/HH`, based on each run's time."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, substring_index, to_json, unhex
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from insightmill.functions.text import quoted
from insightmill.operators.conversions import JSON_TIME_FORMATS, NESTED_TYPES
from insightmill.sources.workspace import require_valid_name

# RFC 4180 CSV with no whitespace trimming. Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {
    **JSON_TIME_FORMATS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_results(df: DataFrame, root: str, name: str, run_time: datetime) -> str:
    """Append a run's result to its hourly directory and return that directory.

    Earlier results for the hour are kept. Nested values are written as JSON and binary values as hex. A single-column
    result is padded with an empty column, because its nulls would otherwise be blank lines, which CSV readers skip.
    """
    folder = f"{root}/{require_valid_name(name)}/{run_time:%Y-%m-%d/%H}"
    encoded_df = df.select(
        *(_encode_csv_cell(field).alias(field.name) for field in df.schema)
    )
    if len(encoded_df.columns) == 1:
        encoded_df = encoded_df.withColumn(
            f"after_{encoded_df.columns[0]}", lit(None).cast("string")
        )
    encoded_df.write.mode("append").options(**_CSV_OPTIONS).csv(folder)
    return folder


def read_results(
    spark: SparkSession, root: str, name: str, schema: StructType
) -> DataFrame:
    """Read all archived results of a query using `schema`, with a leading `folder` column relative to `root`."""
    string_encoded_types = (*NESTED_TYPES, BinaryType)
    csv_schema = StructType(
        [
            StructField(
                f.name,
                (
                    StringType()
                    if isinstance(f.dataType, string_encoded_types)
                    else f.dataType
                ),
            )
            for f in schema
        ]
    )
    if len(csv_schema) == 1:
        csv_schema.add(f"after_{csv_schema[0].name}", StringType())
    # Empty fields are read as null for any nullValue. Use a random one, as an empty one would also turn "" into null.
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    folder = substring_index(substring_index("_metadata.file_path", "/", -4), "/", 3)
    return reader.csv(f"{root}/{require_valid_name(name)}").select(
        folder.alias("folder"),
        *(_decode_csv_cell(field).alias(field.name) for field in schema),
    )


def _encode_csv_cell(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, NESTED_TYPES):
        return to_json(value, JSON_TIME_FORMATS)
    return F.hex(value) if isinstance(field.dataType, BinaryType) else value


def _decode_csv_cell(field: StructField) -> Column:
    cell = col(quoted(field.name))
    if isinstance(field.dataType, NESTED_TYPES):
        return from_json(cell, field.dataType, JSON_TIME_FORMATS)
    return unhex(cell) if isinstance(field.dataType, BinaryType) else cell
