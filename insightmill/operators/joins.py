"""Joins that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from insightmill.functions.text import quoted
from insightmill.functions.times import epoch_minutes
from insightmill.operators.execution import Sized, sized

BROADCAST_LIMIT_CONF = "spark.insightmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_SALTS_PER_CORE = 4


def join_many_to_one(
    many_side: DataFrame | Sized,
    one_side: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `many_side`, whose join keys may be skewed, to `one_side`, whose join keys are unique.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti' with `many_side` on the left, or 'right' to keep
    all of `one_side`. A side is broadcast only if its measured size is within the limit; the other side
    is then scanned but not shuffled. Otherwise the join is salted, and each `one_side` row is replicated
    only to the salts that occur for its key, so infrequent keys are not replicated unnecessarily.
    """
    keys = list(keys)
    left_df, right_df = (
        side.rows if isinstance(side, Sized) else side for side in (many_side, one_side)
    )
    if how != "right" and fits_broadcast(one_side):
        return left_df.join(broadcast(right_df), keys, how)
    if fits_broadcast(many_side):
        if how in ("inner", "right"):
            return broadcast(left_df).join(right_df, keys, how)
        matched_df = right_df.join(
            broadcast(left_df.select(*map(quoted, keys))), keys, "left_semi"
        )
        return left_df.join(matched_df, keys, how)

    def prevent_broadcast(df: DataFrame) -> DataFrame:
        # Spark estimates size from compressed files, so it could broadcast a side that was measured as too large.
        return (
            df.hint("merge")
            if isinstance(one_side, Sized) and not fits_broadcast(one_side)
            else df
        )

    # The generator keeps the plan identical for both uses of this DataFrame, so Spark reuses its shuffles.
    salted_df = left_df.select(
        inline(array(struct("*", _deterministic_salt(left_df).alias("_salt"))))
    )
    key_salts_df = salted_df.select(*map(quoted, keys), "_salt").distinct()
    replicated_df = key_salts_df.join(
        prevent_broadcast(right_df), keys, "right" if how == "right" else "inner"
    )
    return salted_df.join(prevent_broadcast(replicated_df), [*keys, "_salt"], how).drop(
        "_salt"
    )


def fits_broadcast(side: DataFrame | Sized) -> bool:
    """Return whether `side` has a measured size within the broadcast limit. Always False if broadcasts are disabled."""
    if not isinstance(side, Sized):
        return False
    conf = side.rows.sparkSession.conf
    broadcast_enabled = not conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return broadcast_enabled and side.byte_count <= int(
        conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT))
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Derive a salt from the row's content, so that a retried task sends each row to the same partition."""
    spark = df.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    unhashable_types = (ArrayType, MapType, StructType, VariantType)
    hash_inputs = [
        (
            f"CAST({quoted(f.name)} AS string)"
            if isinstance(f.dataType, unhashable_types)
            else quoted(f.name)
        )
        for f in df.schema
    ]
    return expr(
        f"pmod(xxhash64({', '.join(hash_inputs)}), {parallelism * _SALTS_PER_CORE})"
    )


def aggregate_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, Callable[[str], Column]],
    *,
    strict: bool = False,
    forward: bool = False,
    burst_rows: int = 100_000,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key up to the probe's timestamp.

    Both sides must have the `keys` and a non-null `time` column. `measures` maps columns of `events_df`
    to `F.max`, `F.min` or `F.sum`; the maximum of a column that starts with the timestamp gives a standard
    as-of join. `strict` excludes events with the same timestamp, and `forward` aggregates later events instead.

    This avoids a range join, and no task sorts an entire key. Each key is bucketed by minute, and each bucket is
    scanned separately, starting from a carry-in row that aggregates all preceding buckets. If any bucket exceeds
    `burst_rows`, only distinct timestamps are scanned, and the probes are joined back to the results.
    """

    def sort_order(name: str) -> Column:
        return desc(name) if forward else asc(name)

    def running_aggregates(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in measures.items()
        }

    def build_timeline(probes_df: DataFrame, events_df: DataFrame) -> DataFrame:
        tagged_probes_df = probes_df.withColumn("_turn", lit(probe_order))
        tagged_events_df = events_df.select(
            *keys, time, *measures, lit(event_order).alias("_turn")
        )
        return tagged_probes_df.unionByName(
            tagged_events_df, allowMissingColumns=True
        ).withColumn("_minute", epoch_minutes(col(time)))

    def scan_timeline(df: DataFrame) -> DataFrame:
        minute_window = Window.partitionBy(*keys, "_minute").orderBy(
            isnotnull("_turn"), sort_order(time), "_turn"
        )
        return (
            df.unionByName(carry_in.rows.drop("_rows"), allowMissingColumns=True)
            .withColumns(
                running_aggregates(
                    minute_window.rowsBetween(
                        Window.unboundedPreceding, Window.currentRow
                    )
                )
            )
            .where(col("_turn") == probe_order)
            .drop("_turn", "_minute")
        )

    probe_order, event_order = (0, 1) if strict else (1, 0)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline_df = build_timeline(probes_df, events_df)
    per_minute_df = timeline_df.groupBy(*keys, "_minute").agg(
        *agg_exprs, count("*").alias("_rows")
    )
    carry_in = sized(
        per_minute_df.withColumns(running_aggregates(preceding_window)),
        expr("coalesce(max(_rows), 0) AS busiest"),
    )
    if carry_in.metrics["busiest"] <= burst_rows:
        return scan_timeline(timeline_df)
    distinct_timeline_df = build_timeline(
        probes_df.select(*keys, time).distinct(),
        events_df.groupBy(*keys, time).agg(*agg_exprs),
    )
    return join_many_to_one(
        probes_df, scan_timeline(distinct_timeline_df), [*keys, time], "left"
    ).select(*probes_df.columns, *measures)
