"""A large hash-partitioned table with few rows per key, updated a few shards at a time."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from insightmill.operators.execution import Sized, sized
from insightmill.sources.layouts import SHARD, Layout
from insightmill.sources.workspace import Workspace

INITIAL_SHARDS = 8
ROWS_PER_SHARD = 250_000


class ShardedTable:
    """A table hash-partitioned on its first key column and created on first use.

    An update reads and rewrites only the affected shards. The shard count grows with the table,
    so the cost of updating one row does not depend on the table size.
    """

    def __init__(
        self, workspace: Workspace, name: str, ddl: str, key: Sequence[str]
    ) -> None:
        self.workspace = workspace
        self.name = name
        self._key = key
        workspace.create_table(
            name, f"{ddl}, {SHARD} int", self._layout(INITIAL_SHARDS)
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.workspace.version(self.name).folders

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the given shards, or the whole table by default."""
        return self.workspace.scan_table(self.name, shards)

    def replace(self, rows: DataFrame, shards: int | None = None) -> int:
        """Overwrite the table with `rows` and return the row count."""
        shards = shards or self._shard_count()
        sharded_df = rows.withColumn(SHARD, self._shard(shards))
        return self.workspace.replace_table(self.name, sharded_df, self._layout(shards))

    def update(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame, Sized], DataFrame]
    ) -> Sized:
        """Overwrite the shards affected by `changes_df` with `merge_fn(existing rows, changes)`.

        Returns the materialized changes, with the affected shard IDs in the `shards` metric.
        """
        count = self._grown_shard_count()
        batch = sized(changes_df, collect_set(self._shard(count)).alias("shards"))
        if shards := batch.metrics["shards"]:
            merged_df = merge_fn(self.read(shards), batch).withColumn(
                SHARD, self._shard(count)
            )
            self.workspace.replace_partitions(
                self.name, merged_df, self._layout(count), shards
            )
        return batch

    def _layout(self, shards: int) -> Layout:
        return Layout(
            key=self._key, partition_by=SHARD, properties={"shards": str(shards)}
        )

    def _shard(self, count: int) -> Column:
        return pmod(xxhash64(self._key[0]), lit(count)).cast("int")

    def _shard_count(self) -> int:
        return int(
            self.workspace.version(self.name).layout.properties.get(
                "shards", INITIAL_SHARDS
            )
        )

    def _grown_shard_count(self) -> int:
        """Return the shard count, resharding first if the shards are too large or the table is unsharded."""
        version = self.workspace.version(self.name)
        count = self._shard_count()
        if (
            version.row_count > count * ROWS_PER_SHARD
            or version.layout.partition_by != SHARD
        ):
            count = max(count, 4 * self.read().count() // ROWS_PER_SHARD)
            self.replace(self.read(), count)
        return count
