"""Row counts and the export bucket counts derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

ROWS_PER_BUCKET = 50_000


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with `row_count`."""
    return df.agg(count("*").alias("row_count"))


def bucket_count(num_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Return the bucket count: one, plus one per full `rows_per_bucket`. By default, exactly 50,000 rows give two."""
    return num_rows // rows_per_bucket + 1


def plan_buckets(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Return a single-row DataFrame with the `row_count` and `bucket_count` for an export of `df`."""
    return row_count(df).selectExpr(
        "row_count", f"row_count DIV {rows_per_bucket:d} + 1 AS bucket_count"
    )
