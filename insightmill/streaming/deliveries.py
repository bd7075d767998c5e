"""Deduplicate an at-least-once, out-of-order log so that each row is processed exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    md5,
    struct,
    to_json,
    unhex,
)

from insightmill.functions.text import quoted
from insightmill.functions.times import epoch_minutes
from insightmill.operators.conversions import JSON_TIME_FORMATS
from insightmill.operators.execution import checkpointed, sized
from insightmill.sources import files
from insightmill.sources.workspace import Workspace, require_valid_name


class DeduplicationStore:
    """Digests of all rows delivered by the stream `name`, partitioned by the date of `arrival_col`.

    That column holds a row's first arrival time, which its duplicates share. A batch is therefore compared
    only with its own partitions, however long the stream has run, and late rows are never dropped.
    """

    def __init__(
        self, workspace: Workspace, name: str, arrival_col: str = "received_at"
    ) -> None:
        self._spark = workspace.spark
        self._arrival = arrival_col
        self.folder = f"{workspace.root}/seen/{require_valid_name(name)}"

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows not seen in any earlier batch. Retrying a batch returns the same rows."""
        minute = coalesce(epoch_minutes(col(quoted(self._arrival))), lit(0)).cast(
            "bigint"
        )
        digest = unhex(md5(to_json(struct("*"), JSON_TIME_FORMATS)))
        dedup_columns = (
            digest.alias("_digest"),
            minute.alias("_minute"),
            floor(minute / (24 * 60)).alias("_day"),
        )
        range_metrics = (
            expr("collect_set(_day) AS days"),
            expr("min(_minute) AS first"),
            expr("max(_minute) AS last"),
        )
        incoming = sized(
            batch_df.distinct().select("*", *dedup_columns), *range_metrics
        )

        new_df = incoming.rows
        batch_partitions = {f"_day={day}" for day in incoming.metrics["days"]}
        if existing_partitions := batch_partitions.intersection(
            files.list_names(self._spark, self.folder)
        ):
            reader = self._spark.read.schema(
                "_digest binary, _minute bigint, _batch bigint"
            )
            seen_df = reader.parquet(
                *(f"{self.folder}/{partition}" for partition in existing_partitions)
            ).where(
                f"_batch < {batch_id:d} AND _minute BETWEEN {incoming.metrics['first']} AND {incoming.metrics['last']}"
            )
            new_df = checkpointed(new_df.join(seen_df, "_digest", "left_anti"))
        digests_df = new_df.selectExpr(
            "_digest", "_minute", f"{batch_id:d}L AS _batch", "_day"
        )
        digests_df.write.partitionBy("_day").parquet(self.folder, mode="append")
        return new_df.select(*map(quoted, batch_df.columns))
