"""Tables partitioned by day, so that a batch overwrites only the partitions it affects."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, when
from pyspark.sql.types import StructField, StructType

from insightmill.operators.execution import Sized, sized
from insightmill.operators.keyed import upsert_by_key
from insightmill.sources.layouts import Layout
from insightmill.sources.workspace import Workspace

_DAILY_LAYOUT = Layout(partition_by="day")


class DailyTable:
    """A table with the schema `ddl`, partitioned by the date of `time` and created on first use."""

    def __init__(self, workspace: Workspace, name: str, ddl: str, time: str) -> None:
        workspace.create_table(name, f"{ddl}, day date", _DAILY_LAYOUT)
        self.workspace, self.name = workspace, name
        self._day = col(time).cast("date")

    def days(self) -> list[date]:
        """Return the dates of the non-empty partitions in ascending order."""
        return sorted(
            map(date.fromisoformat, self.workspace.version(self.name).partitions)
        )

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for `days`."""
        return self.workspace.scan_table(self.name, days).drop("day")

    def rewrite(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the partitions for `days` with `df`."""
        self.workspace.replace_partitions(
            self.name, df.withColumn("day", self._day), _DAILY_LAYOUT, days
        )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, Sized], DataFrame]
    ) -> list[date]:
        """Merge `df` into its partitions with `merge_fn(existing rows, batch)` and return the affected dates."""
        batch = sized(df, collect_set(self._day).alias("days"))
        if days := batch.metrics["days"]:
            all_partitions_new = set(days).isdisjoint(self.days())
            self.rewrite(
                days,
                batch.rows if all_partitions_new else merge_fn(self.read(days), batch),
            )
        return days


def make_totals_writer(
    workspace: Workspace, name: str, schema: StructType, key_columns: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Return a function that adds one batch's counts and sums to a daily table.

    The first key column must be the time column. Each row stores the `batch_id` that last updated it,
    so retrying a batch is idempotent.
    """
    table = DailyTable(
        workspace,
        name,
        f"{schema.toNullable().toDDL()}, batch_id bigint",
        key_columns[0],
    )

    def merge_totals(old: Column, new: Column) -> dict[str, Column]:
        is_retry = old["batch_id"] == new["batch_id"]

        def accumulate(field: StructField) -> Column:
            current, delta = old[field.name], new[field.name]
            return (
                when(is_retry, current)
                .otherwise(coalesce(current + delta, current, delta))
                .cast(field.dataType)
            )

        totals = {
            field.name: accumulate(field)
            for field in schema
            if field.name not in key_columns
        }
        return totals | {"batch_id": new["batch_id"]}

    def write_totals(totals_df: DataFrame, batch_id: int) -> None:
        batch_df = totals_df.selectExpr("*", f"{batch_id:d}L AS batch_id")
        table.merge(
            batch_df,
            lambda existing_df, updates: upsert_by_key(
                existing_df, updates, key_columns, merge_totals
            ),
        )

    return write_totals
