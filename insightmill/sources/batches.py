"""An append-only table partitioned by batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from insightmill.sources.layouts import Layout
from insightmill.sources.workspace import Workspace


class BatchTable:
    """A table with one partition per batch, created on first use.

    Appending the latest batch again overwrites it, so retries are idempotent. When the table exceeds
    `max_batches` partitions, the smaller half of the earlier partitions are compacted into one, which
    keeps the table fast to open even for long-running jobs.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        ddl: str,
        *,
        key: Sequence[str] = (),
        max_batches: int = 32,
    ) -> None:
        self.workspace, self.name = workspace, name
        self._layout = Layout(key=key, partition_by="batch_id", gather=False)
        self._max_batches = max_batches
        workspace.create_table(name, f"{ddl}, batch_id bigint", self._layout)

    def rows(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.workspace.scan_table(self.name).drop("batch_id")

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has rows. Reliable only for the latest batch and batches not yet compacted."""
        return str(batch_id) in self.workspace.version(self.name).partitions

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. `batch_id` must be new or equal to that of the latest batch."""
        self._write(df, batch_id, [batch_id])
        folders = self.workspace.version(self.name).folders
        if len(folders) > self._max_batches:
            earlier_folders = sorted(
                (f for f in folders if str(batch_id) not in f.partitions),
                key=lambda f: f.row_count,
            )
            ids_to_compact = [
                int(value)
                for folder in earlier_folders[: len(earlier_folders) // 2 + 1]
                for value in folder.partitions
            ]
            self._write(
                self.workspace.scan_table(self.name, ids_to_compact).hint("rebalance"),
                max(ids_to_compact),
                ids_to_compact,
            )

    def _write(self, df: DataFrame, batch_id: int, replaced_ids: Sequence[int]) -> None:
        batch_df = df.withColumn("batch_id", expr(f"{batch_id:d}L"))
        self.workspace.replace_partitions(
            self.name, batch_df, self._layout, replaced_ids
        )
