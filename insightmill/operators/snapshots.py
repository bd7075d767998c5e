"""Snapshot comparison and operations on the resulting key sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull

from insightmill.operators.execution import sized
from insightmill.operators.joins import join_many_to_one


def find_unchanged_rows(
    current: DataFrame, previous: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the current rows that match a previous row on the key and all of `compare_cols`.

    `matches` counts the matching previous rows. They are aggregated before the join, so duplicates
    cause no fan-out. Nulls never match.
    """
    join_cols = [key, *compare_cols]
    return current.join(
        previous.groupBy(*join_cols).agg(count("*").alias("matches")), join_cols
    )


def find_changed_rows(
    current: DataFrame,
    previous: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    *,
    unique: bool = False
) -> DataFrame:
    """Return the current rows for new and changed keys. Deleted keys and null keys are excluded.

    If a key has several current rows, a match on any one excludes them all. Set `unique` when current
    keys are known to be unique, which saves a join.
    """
    join_cols = [key, *compare_cols]
    non_null_df = current.where(isnotnull(key))
    previous_values = previous.select(*join_cols).distinct()
    if unique:
        return non_null_df.join(previous_values, join_cols, "left_anti").select(
            *current.columns
        )
    unchanged_keys = (
        previous_values.join(
            non_null_df.select(*join_cols).distinct(), join_cols, "left_semi"
        )
        .select(key)
        .distinct()
    )
    return join_many_to_one(
        non_null_df, sized(unchanged_keys), [key], "left_anti"
    ).select(*current.columns)


def expand_references(
    seed_df: DataFrame, df: DataFrame, key: str, refs_col: str, condition: Column
) -> DataFrame:
    """Return the entries of the array `refs_col` that are not seed keys, for seed rows that satisfy `condition`.

    The result has one `(key, dependency)` row per entry. Only direct dependencies (one hop) are followed.
    """
    seed_keys = sized(seed_df.select(key).distinct())
    dependents_df = join_many_to_one(
        df.where(condition).select(key, refs_col), seed_keys, [key], "left_semi"
    )
    edges_df = dependents_df.select(
        col(key).alias("_asker"), explode(refs_col).alias(key)
    )
    external_edges_df = join_many_to_one(edges_df, seed_keys, [key], "left_anti")
    return external_edges_df.select(
        col("_asker").alias(key), col(key).alias("dependency")
    )


def union_keys(left: DataFrame, right: DataFrame, distinct: bool = True) -> DataFrame:
    """Union two key sets by column name, deduplicating unless `distinct` is false."""
    union_df = left.unionByName(right)
    return union_df.distinct() if distinct else union_df
