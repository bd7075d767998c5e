"""Parquet folders that are bucketed and sorted by a key, so that joins on that key do not shuffle them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from insightmill.sources import files


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet dataset at `path` with the DDL schema `columns`, hashed by `key` into `buckets` buckets."""

    spark: SparkSession
    path: str
    columns: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        """Return a snapshot of the folder. Later appends are not visible in the result."""
        with self._as_table() as table:
            return self.spark.table(table)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by position. Each task writes one sorted file per bucket it has rows for."""
        with self._as_table() as table:
            df.write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the folder as an external table, as Spark reads bucket metadata only from its catalog."""
        name = f"bucketed_{uuid.uuid4().hex}"
        files.make_folder(self.spark, self.path)
        self.spark.sql(
            f"""CREATE TABLE {name} ({self.columns}) USING parquet
            OPTIONS ('compression' 'zstd', 'parquet.page.size.row.check.min' '1')
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION :path""",
            {"path": files.qualified(self.spark, self.path)},
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")
