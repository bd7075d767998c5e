"""Operators on columns that hold comma-separated lists, such as statuses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, split

from insightmill.functions.status import is_plain_token


def filter_by_status(df: DataFrame, status_col: str, substring: str) -> DataFrame:
    """Return the rows whose status contains `substring` (case-sensitive)."""
    return df.where(col(status_col).contains(substring))


def extract_tokens(df: DataFrame, column: str, exclude: tuple[str, ...]) -> DataFrame:
    """Explode a list into one row per token that is longer than one character and contains no excluded word.

    The list column is replaced by `token_no`, the 1-based position before filtering, and `token`.
    """
    return (
        df.select("*", posexplode(split(column, ",")).alias("token_no", "token"))
        .where(is_plain_token(col("token"), exclude))
        .withColumn("token_no", col("token_no") + 1)
        .drop(column)
    )
