"""Read and write gzip-compressed JSON Lines, the export file format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from insightmill.functions.text import sql_string_literal
from insightmill.operators.conversions import JSON_TIME_FORMATS
from insightmill.sources import files
from insightmill.sources.folders import list_tree
from insightmill.sources.layouts import Layout
from insightmill.sources.task_files import FILE

JSON_OPTIONS = {**JSON_TIME_FORMATS, "compression": "gzip", "lineSep": "\n"}

_MIN_LINES_PER_TASK = 4_000


def export_layout(key: str, buckets: int, split_buckets: bool) -> Layout:
    """Return the layout of an export table."""
    return Layout(
        "json",
        JSON_OPTIONS,
        bucket_by=key,
        buckets=buckets,
        split_buckets=split_buckets,
    )


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write a DataFrame to a new directory without bucketing and return `path`."""
    df.write.options(**JSON_OPTIONS).json(path)
    return path


def parse_record_sql(column: str, schema: StructType) -> str:
    """Return a SQL expression that parses an exported line back into its original row."""
    options = ", ".join(
        sql_string_literal(text) for pair in JSON_TIME_FORMATS.items() for text in pair
    )
    return f"from_json({column}, {sql_string_literal(schema.toNullable().toDDL())}, map({options}))"


def is_export_file() -> Column:
    """Check whether a tree entry belongs to an export: any file except Hadoop's `_SUCCESS` marker."""
    return expr(
        f"kind = '{FILE}' AND substring_index(file_path, '/', -1) <> '_SUCCESS'"
    )


def scan_json_lines(
    spark: SparkSession, path: str, *, keep_errors: bool = False
) -> DataFrame:
    """Read the raw lines of every export file under `path`, regardless of name: `input_file`, `line_no` and `line_text`.

    Only LF terminates a line. An unreadable file fails the job. With `keep_errors`, it instead produces a
    final row with `error` set, and the caller must treat that file's preceding lines as unreliable.
    """
    tree = list_tree(spark, path)
    lines = tree.read_lines(
        tree.complete_entries().where(is_export_file()).select("file_path")
    )
    input_file = concat(lit(f"{files.qualified(spark, path)}/"), "file_path").alias(
        "input_file"
    )
    output_df = lines.select(input_file, "line_no", "line_text", "error")
    raise_error_sql = "raise_error('cannot read ' || input_file || ': ' || error)"
    return (
        output_df
        if keep_errors
        else output_df.where(f"IF(error IS NULL, true, {raise_error_sql})").drop(
            "error"
        )
    )


def scan_spark_export(
    spark: SparkSession, path: str, line_count: int, buckets: int
) -> DataFrame:
    """Read a Spark-written export with the native reader, giving the `scan_json_lines` columns with a null `line_no`.

    Gzip is not splittable, so an export with few `buckets` is repartitioned to use the idle cores.
    """
    null_columns = "CAST(NULL AS bigint) AS line_no", "CAST(NULL AS string) AS error"
    lines = spark.read.text(path, lineSep="\n")
    output_df = lines.selectExpr(
        "_metadata.file_path AS input_file",
        null_columns[0],
        "value AS line_text",
        null_columns[1],
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, line_count // _MIN_LINES_PER_TASK
    )
    return (
        output_df.repartition(num_partitions)
        if num_partitions >= 2 * buckets
        else output_df
    )
