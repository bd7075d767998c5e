"""Validate export file lines and deduplicate them into items.

A line is a row of `(input_file, line_no, insight_name, key_name, line_text, exported_at)`. An export, identified
by `(insight_name, exported_at)`, is a full snapshot of its insight. Lines may be delivered more than once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from insightmill.operators.execution import Sized, sized
from insightmill.operators.joins import join_many_to_one
from insightmill.operators.keyed import latest_per_key
from insightmill.operators.records import validate_json, validate_key
from insightmill.sources.json_lines import scan_json_lines

EXPORT_ID_COLUMNS = ("insight_name", "exported_at")
ITEM_ID_COLUMNS = ("insight_name", "item_key")
# Identifies a line and breaks ties between lines with the same key: the highest value is kept.
LINE_ID_COLUMNS = ("input_file", "line_no")


def scan_export(
    spark: SparkSession, path: str, insight: str, key: str, exported_at: datetime
) -> DataFrame:
    """Read the lines of one export from its folder of gzip files."""
    return scan_json_lines(spark, path).withColumns(
        {
            "insight_name": lit(insight),
            "key_name": lit(key),
            "exported_at": lit(exported_at.isoformat()).cast("timestamp_ntz"),
        }
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `item_key` to valid lines and a rejection `reason` to invalid ones."""
    return validate_key(validate_json(lines), col("key_name"))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are JSON objects with a non-blank string key, adding that key as `item_key`."""
    return validate_lines(lines).where("reason IS NULL").drop("reason")


def get_items_by_export(lines: DataFrame) -> DataFrame:
    """Return `(insight_name, exported_at, item_key, item)`, deduplicated by key within each export."""
    candidates = filter_valid_lines(lines).select(
        *EXPORT_ID_COLUMNS, "item_key", col("line_text").alias("item"), *LINE_ID_COLUMNS
    )
    return latest_per_key(
        candidates, [*EXPORT_ID_COLUMNS, "item_key"], LINE_ID_COLUMNS
    ).drop(*LINE_ID_COLUMNS)


def get_latest_exports(lines: DataFrame) -> DataFrame:
    """Return the latest `exported_at` for each `insight_name`, even if that export has no valid lines."""
    return lines.groupBy("insight_name").agg(F.max("exported_at").alias("exported_at"))


def filter_by_exports(lines: DataFrame, exports: Sized) -> DataFrame:
    """Return the lines of the given exports. Filtering before validation avoids parsing the other lines."""
    return join_many_to_one(lines, exports, EXPORT_ID_COLUMNS, "left_semi")


def get_latest_export_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of each insight's latest export."""
    return filter_by_exports(lines, sized(get_latest_exports(lines)))
