"""Incremental refresh: rebuild only the daily partitions of an insight whose source rows changed."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from insightmill.operators.fingerprints import set_fingerprint
from insightmill.sources.layouts import Layout
from insightmill.sources.workspace import Change, Workspace


def refresh_days(
    workspace: Workspace,
    name: str,
    source_df: DataFrame,
    date_col: str,
    transform: Callable[[DataFrame], DataFrame],
) -> list[date]:
    """Incrementally refresh a daily insight from its source, and return the days that were rebuilt.

    `source_df` holds only the columns the insight uses, including `date_col`; rows with a null date
    are dropped. `transform` computes the insight's rows, including `date_col`, from the source rows of
    whole days. A day is rebuilt if its set of source rows is new, changed or deleted. The per-day
    fingerprints are stored in `<name>__days`, which is published after the insight.
    """
    source_df = source_df.where(isnotnull(date_col))
    fingerprint_table = f"{name}__days"
    with Change(workspace) as change:
        change.write(fingerprint_table, set_fingerprint(source_df, date_col))
        fingerprints_df = change.read(fingerprint_table)
        if workspace.version(fingerprint_table):
            fingerprints_df = fingerprints_df.union(
                workspace.scan_table(fingerprint_table)
            )
        # Safe to collect: at most two rows per calendar day, regardless of source size.
        unmatched_df = (
            fingerprints_df.groupBy(date_col, "csum").count().where("count = 1")
        )
        changed_days = sorted(
            {row[0] for row in unmatched_df.select(date_col).collect()}
        )
        if changed_days or not workspace.version(name):
            # Unlike an IN list, a range filter is pushed down even when the date is derived from a timestamp.
            in_range = (
                col(date_col).between(changed_days[0], changed_days[-1])
                if changed_days
                else lit(False)
            )
            rebuilt_df = transform(
                source_df.where(in_range & col(date_col).isin(changed_days))
            )
            workspace.replace_partitions(
                name, rebuilt_df, Layout(partition_by=date_col), changed_days
            )
    return changed_days
