"""Helpers for materializing DataFrames and controlling when and how often Spark evaluates them."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from insightmill.functions.text import quoted
from insightmill.sources import files

ROWS_PER_SPOOL = 2_000

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Sized:
    """A materialized DataFrame with its measured uncompressed size, used to decide whether to broadcast it."""

    rows: DataFrame
    row_count: int
    byte_count: int
    metrics: dict[str, Any] = field(default_factory=dict)

    def select(self, *expressions: str) -> "Sized":
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def where(self, condition: str | Column) -> "Sized":
        """Filter rows. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.where(condition))


def size_metrics(schema: StructType) -> list[Column]:
    """Return the `row_count` and `byte_count` aggregates to observe during a write."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for column in schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(column.name)}), 0)")
        elif isinstance(column.dataType, (ArrayType, MapType, StructType, VariantType)):
            size_exprs.append(
                f"4L * coalesce(octet_length(CAST({quoted(column.name)} AS string)), 0)"
            )
    return [
        expr("count(1) AS row_count"),
        expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS byte_count"),
    ]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    files.shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the DataFrame by writing it as Parquet and reading it back.

    Unlike `checkpointed`, this allows column pruning and resets Spark's size estimate. A checkpoint inherits
    its estimate, which iterative joins multiply until planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = path or files.scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spool_to_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame from rows that can only be produced on the driver, spilling each full batch to Parquet."""
    spool_dir = None
    for batch in chain(batched(rows, ROWS_PER_SPOOL), [()]):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in batch], schema
        )
        batch_df = spark.createDataFrame(table)
        if len(batch) < ROWS_PER_SPOOL:
            break
        spool_dir = spool_dir or files.scratch_path(spark, "rows")
        batch_df.write.parquet(spool_dir, mode="append")
    return (
        batch_df.union(spark.read.schema(batch_df.schema).parquet(spool_dir))
        if spool_dir
        else batch_df
    )


def sized(
    rows: DataFrame,
    *metrics: Column,
    store: Callable[[DataFrame], DataFrame] = checkpointed,
) -> Sized:
    """Materialize the DataFrame, collecting its size and any additional named aggregates in the same pass."""
    observation = Observation()
    materialized_df = store(
        rows.observe(observation, *size_metrics(rows.schema), *metrics)
    )
    observed_metrics = dict(observation.get)
    return Sized(
        materialized_df,
        observed_metrics.pop("row_count"),
        observed_metrics.pop("byte_count"),
        observed_metrics,
    )


@contextmanager
def staged(rows: DataFrame, *metrics: Column) -> Iterator[Sized]:
    """Like `sized`, but for large data: stage it as temporary Parquet files that are deleted on exit."""
    path = files.scratch_path(rows.sparkSession, "rows")
    try:
        yield sized(
            rows, *metrics, store=lambda observed_df: written(observed_df, path)
        )
    finally:
        files.discard(rows.sparkSession, path)


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a regular column's expression into every filter on it, which would, for example, parse
    the same JSON several times. It does not inline the input of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind the DataFrame to another session of the same application, so it runs with that session's config."""
    # A union uses the session of its left side, and Catalyst prunes the empty side.
    null_columns = ", ".join(f"NULL AS {quoted(name)}" for name in rows.columns)
    return spark.sql(f"SELECT {null_columns} WHERE false").union(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
