"""A keyed table of large groups of rows, where each group is overwritten in full without rewriting the others.

Each write appends a partition to the bucketed table `<name>__parts`, and the small manifest table
`<name>__groups` maps each group to its current partition. The view `<name>` joins the two.
"""

import secrets
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit

from insightmill.operators.execution import Sized, sized
from insightmill.operators.joins import join_many_to_one
from insightmill.sources.layouts import Layout, bloom_filter_options
from insightmill.sources.workspace import Change, Workspace, parse_columns

PART, ADDRESS = "part_no", "address"

# Aggregates a DataFrame to one row per `address`.
Reducer = Callable[[DataFrame], DataFrame]


def build_row_address(group: str, key: str) -> Column:
    """Concatenate a row's key, group and `part_no`, because Spark only prunes buckets on a single column."""
    return expr(f"concat({key}, '/', {group}, '/', length({group}), '/', {PART})")


def part_numbers_metric() -> Column:
    """Return the `parts` metric, which collects the distinct `part_no` values."""
    return collect_set(PART).alias("parts")


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of the table: `groups` maps each group to its `part_no`; `parts` reads some or all partitions."""

    groups: Sized
    parts: Callable[[Iterable[int] | None], Sized]
    group: str
    buckets: int = 0

    def rows(self, groups: Sized | None = None) -> Sized:
        """Return the current rows of all groups, or only of `groups`, which must be sized with `part_numbers_metric`."""
        parts = self.parts(groups.metrics["parts"] if groups else None)
        return replace(
            parts,
            rows=join_many_to_one(
                parts, groups or self.groups, [self.group, PART], "left_semi"
            ),
        )


class GroupedTable:
    """A table whose `key` is a group column and a string column. `metadata_ddl` declares per-group metadata columns.

    The first write creates the table and fixes the number of `buckets`, which defaults to the session's shuffle
    partitions. Threads in the same application may write different groups concurrently.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        ddl: str,
        key: Sequence[str],
        metadata_ddl: str = "",
        buckets: int | None = None,
    ) -> None:
        self.workspace = workspace
        self.name = name
        self.parts = f"{name}__parts"
        self._groups = f"{name}__groups"
        self._key = key
        self._group = key[0]
        self._ddl = ddl
        self._buckets = buckets
        self._part_ddl = f"{ddl}, {ADDRESS} string, {PART} bigint"
        self._group_ddl = ", ".join(
            filter(None, [f"{key[0]} string", metadata_ddl, f"{PART} bigint"])
        )

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, which stays consistent during concurrent writes."""
        workspace = self.workspace
        while True:
            groups_version = workspace.version(self._groups)
            parts_version = workspace.version(self.parts)
            if workspace.version(self._groups) == groups_version:
                break
        if groups_version:
            read_parts = partial(workspace.sized_version, parts_version)
            buckets = parts_version.layout.buckets
            return Snapshot(
                workspace.sized_version(groups_version),
                read_parts,
                self._group,
                buckets,
            )
        empty_groups, empty_rows = (
            Sized(workspace.no_rows(ddl), 0, 0)
            for ddl in (self._group_ddl, self._part_ddl)
        )
        return Snapshot(empty_groups, lambda _: empty_rows, self._group)

    def replace(
        self,
        groups: DataFrame,
        rows: DataFrame,
        reducer: Reducer | None,
        change: Change | None = None,
    ) -> int:
        """Overwrite `groups` (one row per group, with its metadata) with the reduced `rows` and return the row count.

        If `change` is given, the rows become visible only when it is published.
        """
        part_no = lit(secrets.randbits(62)).cast("bigint")
        addressed_df = rows.withColumn(PART, part_no).withColumn(
            ADDRESS, build_row_address(*self._key)
        )
        reduced_df = (reducer(addressed_df) if reducer else addressed_df).withColumn(
            PART, part_no
        )
        with nullcontext(change) if change else Change(self.workspace) as change:
            change.on_publish(
                lambda: self._point(groups.withColumn(PART, part_no)), guard=self.name
            )
            output_df = reduced_df.select(*parse_columns(self._part_ddl).names)
            return change.write(
                self.parts,
                output_df,
                self._layout(reduced=bool(reducer)),
                partitions=(),
            )

    def remove(self, groups: Sized) -> None:
        """Delete `groups` (one row per group), rewriting any partitions they share with other groups."""
        with self.workspace.lock(self.name):
            if groups.row_count and self.workspace.version(self._groups):
                group_parts = (
                    self.snapshot()
                    .parts(None)
                    .rows.select(self._group, PART)
                    .distinct()
                )
                affected_parts = join_many_to_one(
                    group_parts, groups, [self._group], "left_semi"
                )
                self._rewrite(
                    affected_parts.select(part_numbers_metric()).first().parts, groups
                )

    def compact(self) -> None:
        """Rewrite all current rows into one partition, dropping superseded rows left in shared partitions."""
        with self.workspace.lock(self.name):
            if parts_version := self.workspace.version(self.parts):
                self._rewrite(
                    list(map(int, parts_version.partitions)),
                    self.snapshot().groups.where("false"),
                )

    def _rewrite(self, part_numbers: list[int], removed_groups: Sized) -> None:
        snapshot = self.snapshot()
        retained_df = join_many_to_one(
            snapshot.groups.where(col(PART).isin(part_numbers)),
            removed_groups,
            [self._group],
            "left_anti",
        )
        if (retained_groups := sized(retained_df, part_numbers_metric())).row_count:
            self.replace(
                retained_groups.rows, snapshot.rows(retained_groups).rows, None
            )
        self._point(removed_groups.rows.select(self._group))
        self.workspace.drop_partitions(self.parts, part_numbers)

    def _point(self, entries: DataFrame) -> None:
        """Upsert manifest entries and drop unreferenced partitions. An entry without a `part_no` deletes its group."""
        workspace = self.workspace
        manifest = self.snapshot().groups
        entries = manifest.rows.where("false").unionByName(
            entries, allowMissingColumns=True
        )
        old_entries, new_entries = (
            df.selectExpr(self._group, "struct(*) AS entry")
            for df in (manifest.rows, entries)
        )
        all_entries = old_entries.selectExpr("*", "false AS is_new").union(
            new_entries.selectExpr("*", "true")
        )
        merged_df = all_entries.groupBy(self._group).agg(
            expr("max_by(entry, is_new) AS entry"),
            expr(f"max(IF(is_new, NULL, entry.{PART})) AS before"),
        )
        unused_parts_metric = expr(
            f"array_except(collect_set(before), collect_set(entry.{PART})) AS unused"
        )
        merge_result = sized(merged_df, unused_parts_metric, store=self._store_entries)
        workspace.drop_partitions(self.parts, merge_result.metrics["unused"])
        if not workspace.has_view(self.name):
            columns = ", ".join(parse_columns(self._ddl).names)
            from_clause = (
                f"{self.parts} SEMI JOIN {self._groups} USING ({self._group}, {PART})"
            )
            workspace.publish_view(
                self.name, f"SELECT {columns} FROM {from_clause}", listed=False
            )

    def _store_entries(self, merged_df: DataFrame) -> DataFrame:
        entries = merged_df.select("entry.*").where(isnotnull(PART))
        self.workspace.replace_table(self._groups, entries, Layout(key=[self._group]))
        return entries

    def _layout(self, reduced: bool) -> Layout:
        shuffle_partitions = int(
            self.workspace.spark.conf.get("spark.sql.shuffle.partitions")
        )
        parts_version = self.workspace.version(self.parts)
        buckets = (
            parts_version.layout.buckets
            if parts_version
            else self._buckets or shuffle_partitions
        )
        # Aggregating by address already partitions the rows by the same hash, so a second shuffle can be skipped.
        shuffle_options = {
            "split_buckets": True,
            "gather": not (reduced and buckets % shuffle_partitions == 0),
        }
        return Layout(
            "orc",
            bloom_filter_options(ADDRESS),
            [ADDRESS],
            ADDRESS,
            buckets,
            partition_by=PART,
            **shuffle_options,
        )
