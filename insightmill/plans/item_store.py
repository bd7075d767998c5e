"""The keyed item store shared by builds, loaders, lookups and retirement. Each item is its raw export line."""

import time
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from insightmill.functions.text import sql_string_literal
from insightmill.functions.times import utc_now
from insightmill.operators.execution import (
    Sized,
    checkpointed,
    run_concurrently,
    sized,
    staged,
)
from insightmill.operators.joins import join_many_to_one
from insightmill.operators.keyed import latest_per_key
from insightmill.plans.export_lines import (
    EXPORT_ID_COLUMNS,
    ITEM_ID_COLUMNS,
    LINE_ID_COLUMNS,
    validate_lines,
    filter_by_exports,
    filter_valid_lines,
)
from insightmill.sources.batches import BatchTable
from insightmill.sources.folders import FileTree
from insightmill.sources.groups import (
    ADDRESS,
    PART,
    GroupedTable,
    Reducer,
    Snapshot,
    part_numbers_metric,
)
from insightmill.sources.workspace import Change, Workspace

ITEMS_TABLE = "items"

_ITEM_COLUMNS = (*ITEM_ID_COLUMNS, "item", "exported_at", *LINE_ID_COLUMNS)
_ITEM_DDL = """insight_name string, item_key string, item string, exported_at timestamp_ntz,
    input_file string, line_no bigint"""
_REJECT_DDL = "input_file string, line_no bigint, insight_name string, line_text string, reason string"
_FILE_DDL = "input_file string, lines_read bigint, lines_valid bigint, run_no int"


def _to_items(validated: DataFrame) -> DataFrame:
    return (
        validated.where("item_key IS NOT NULL")
        .withColumnRenamed("line_text", "item")
        .select(*_ITEM_COLUMNS)
    )


def _flag_incoming_exports(rows: DataFrame | Sized, incoming: Sized) -> DataFrame:
    """Add a `wanted` flag that is true for lines or files belonging to the incoming exports."""
    return join_many_to_one(
        rows,
        incoming.select(*EXPORT_ID_COLUMNS, "true AS wanted"),
        EXPORT_ID_COLUMNS,
        "left",
    )


def _validate_and_materialize(
    flagged: DataFrame, condition: str, *metrics: Column
) -> AbstractContextManager[Sized]:
    """Validate and materialize lines so they are parsed only once. Only invalid or `wanted` lines keep their text."""
    text_expr = "IF(wanted OR reason IS NOT NULL, line_text, NULL) AS line_text"
    error_columns = ["error"] if "error" in flagged.columns else []
    validated = validate_lines(flagged).where(condition)
    return staged(
        validated.selectExpr(
            *EXPORT_ID_COLUMNS,
            *LINE_ID_COLUMNS,
            text_expr,
            "item_key",
            "reason",
            "wanted",
            *error_columns,
        ),
        *metrics,
    )


class Quarantine:
    """Dead-letter table of invalid lines and their rejection reasons."""

    def __init__(
        self, workspace: Workspace, name: str = f"{ITEMS_TABLE}__rejects"
    ) -> None:
        self._table = BatchTable(workspace, name, _REJECT_DDL)

    def keep(self, validated: DataFrame, load_id: int | None = None) -> None:
        """Append the lines rejected by `validate_lines`. Retrying with the same `load_id` is idempotent."""
        rejected = validated.where("reason IS NOT NULL").select(
            *LINE_ID_COLUMNS, "insight_name", "line_text", "reason"
        )
        self._table.append(rejected, time.time_ns() if load_id is None else load_id)

    def lines(self) -> DataFrame:
        """Return `(input_file, line_no, insight_name, line_text, reason)`, deduplicated across deliveries."""
        return self._table.rows().distinct()


class ItemStore:
    """Stores each insight's latest export, with one item per key.

    The contents depend only on the set of lines loaded, not on ordering, batching or duplicates.
    Loads are therefore idempotent, and a late-arriving file never restores an older export.
    A load is atomic and writes only the insights in its batch. The first load fixes the number
    of `buckets`: use about one per gigabyte of the largest load.
    """

    def __init__(
        self, workspace: Workspace, name: str = ITEMS_TABLE, buckets: int | None = None
    ) -> None:
        self.workspace, self.name = workspace, name
        metadata_ddl = "exported_at timestamp_ntz, key_name string"
        self._table = GroupedTable(
            workspace, name, _ITEM_DDL, ITEM_ID_COLUMNS, metadata_ddl, buckets
        )

    @cached_property
    def quarantine(self) -> Quarantine:
        """The quarantine table for lines rejected by this store's loads."""
        return Quarantine(self.workspace, f"{self.name}__rejects")

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. Every insight, even an empty one, has an `exported_at` and `key_name`."""
        return self._table.snapshot()

    def items(self) -> Sized:
        """Return `insight_name`, `item_key` and `item`, with the source `exported_at`, `input_file` and `line_no`."""
        return self.snapshot().rows().select(*_ITEM_COLUMNS)

    def replace(
        self,
        change: Change,
        insight: str,
        key: str,
        candidates: DataFrame,
        reducer: Reducer,
    ) -> int:
        """Overwrite an insight's items as of the current time, as part of `change`.

        The new items are the result of applying `reducer` to the `(item_key, item, input_file, line_no)` candidates.
        """
        metadata_exprs = (
            f"{sql_string_literal(insight)} AS insight_name",
            f"TIMESTAMP_NTZ '{utc_now()}' AS exported_at",
        )
        export_metadata = self.workspace.spark.sql(
            f"SELECT {', '.join(metadata_exprs)}, {sql_string_literal(key)} AS key_name"
        )
        return self._table.replace(
            export_metadata,
            candidates.selectExpr("*", *metadata_exprs),
            reducer,
            change,
        )

    def load(self, lines: DataFrame, load_id: int | None = None) -> None:
        """Load export lines. Newer exports fully replace older ones, and invalid lines are quarantined."""
        incoming = self._arriving(lines)
        with _validate_and_materialize(
            _flag_incoming_exports(lines, incoming), "wanted OR reason IS NOT NULL"
        ) as validated:
            self._take(validated.rows, incoming, load_id)

    def load_files(self, tree: FileTree, files: Sized) -> DataFrame:
        """Load file tree entries as in `load`. Each needs `insight_name`, `exported_at`, `key_name` and `input_file`.

        Returns `(insight_name, input_file, error, wanted)` for unreadable entries. An insight is skipped entirely if
        any of them is `wanted`, meaning that it belongs to the export that would have replaced the insight's items.
        """
        incoming = self._arriving(files.rows)
        flagged = _flag_incoming_exports(files, incoming).select(
            "file_path", *EXPORT_ID_COLUMNS, "input_file", "key_name", "wanted", "error"
        )
        lines = tree.read_lines(flagged.where("error IS NULL").drop("error"))
        if tree.error_count:
            lines = lines.unionByName(
                flagged.where("error IS NOT NULL"), allowMissingColumns=True
            )
        with _validate_and_materialize(
            lines, "wanted OR reason IS NOT NULL", count("error").alias("errors")
        ) as materialized:
            validated = materialized.rows
            read_errors = validated.where("error IS NOT NULL").select(
                "insight_name", "input_file", "error", "wanted"
            )
            if not materialized.metrics["errors"]:
                self._take(validated, incoming)
                return read_errors.where("false")
            read_errors = checkpointed(read_errors)
            failed_insights = sized(
                read_errors.where("wanted").select("insight_name").distinct()
            )
            readable_exports = sized(
                join_many_to_one(
                    incoming, failed_insights, ["insight_name"], "left_anti"
                ),
                part_numbers_metric(),
            )
            self._take(
                join_many_to_one(
                    validated.where("error IS NULL"),
                    failed_insights,
                    ["insight_name"],
                    "left_anti",
                ),
                readable_exports,
            )
            return read_errors

    def load_items(self, lines: DataFrame) -> None:
        """Like `load` without the quarantine, for lines that are cheap to scan. Superseded exports are not parsed."""
        incoming = self._arriving(lines)
        self._store(validate_lines(filter_by_exports(lines, incoming)), incoming)

    def load_new_files(self, lines: DataFrame) -> int:
        """Incrementally load the files that no previous run has completed, and return the file count.

        `lines` must contain complete files. The file log is committed only after the items are written,
        so a run that fails in between can safely be retried.
        """
        processed_files = self.loaded_files()
        file_log = self._file_record()
        if processed_files.row_count:
            lines = join_many_to_one(
                lines, processed_files, ["input_file"], "left_anti"
            )
        run_no = self.workspace.version(file_log.name).number
        incoming = self._arriving(lines)
        with _validate_and_materialize(
            _flag_incoming_exports(lines, incoming), "true"
        ) as materialized:
            validated = materialized.rows
            distinct_lines = validated.selectExpr(
                *LINE_ID_COLUMNS, "reason IS NULL AS valid"
            ).distinct()
            counts = expr("count(*) AS lines_read"), expr(
                "count_if(valid) AS lines_valid"
            )
            counts_by_file = distinct_lines.groupBy("input_file").agg(
                *counts, lit(run_no).alias("run_no")
            )
            file_stats, _ = run_concurrently(
                lines.sparkSession,
                lambda: sized(counts_by_file),
                lambda: self._take(validated, incoming),
            )
        file_log.append(file_stats.rows, run_no)
        return file_stats.row_count

    def loaded_files(self) -> Sized:
        """Return `(input_file, run_no, lines_read, lines_valid)` per loaded file. Later runs have a higher `run_no`."""
        file_log = self.workspace.sized_table(self._file_record().name)
        return file_log.select("input_file", "run_no", "lines_read", "lines_valid")

    def remove(self, insights: Sized) -> None:
        """Delete the items of the given distinct `insight_name`s, purging their rows from the underlying tables."""
        self._table.remove(insights)

    def compact(self) -> None:
        """Rewrite all items to reclaim the space held by superseded rows from multi-insight loads."""
        self._table.compact()

    def _file_record(self) -> BatchTable:
        return BatchTable(
            self.workspace, f"{self.name}__files", _FILE_DDL, key=["input_file"]
        )

    def _arriving(self, lines: DataFrame) -> Sized:
        """Return each insight's latest export in the batch, unless it is older than the stored one.

        An export that is already partially stored carries its existing `part_no`.
        """
        stored_exports = self.snapshot().groups.rows.selectExpr(
            "insight_name", "exported_at AS stored_at", PART
        )
        export_keys = (
            lines.select(*EXPORT_ID_COLUMNS, "key_name")
            .dropna(subset=EXPORT_ID_COLUMNS)
            .distinct()
        )
        latest_key = expr(
            "min(struct(TIMESTAMP_NTZ '1970-01-01' - exported_at, key_name)).key_name AS key_name"
        )
        latest_exports = export_keys.groupBy("insight_name").agg(
            F.max("exported_at").alias("exported_at"), latest_key
        )
        joined = latest_exports.join(stored_exports, "insight_name", "left")
        existing_part_expr = f"IF(exported_at = stored_at, {PART}, NULL) AS {PART}"
        incoming = joined.where("stored_at IS NULL OR exported_at >= stored_at")
        return sized(
            incoming.selectExpr(*EXPORT_ID_COLUMNS, "key_name", existing_part_expr),
            part_numbers_metric(),
        )

    def _take(
        self, validated: DataFrame, incoming: Sized, load_id: int | None = None
    ) -> None:
        run_concurrently(
            self.workspace.spark,
            lambda: self._store(validated.where("wanted"), incoming),
            lambda: self.quarantine.keep(validated, load_id),
        )

    def _store(self, validated: DataFrame, incoming: Sized) -> None:
        candidates = _to_items(validated)
        if incoming.metrics["parts"]:
            candidates = candidates.union(
                self.snapshot().rows(incoming).rows.select(*_ITEM_COLUMNS)
            )
        if incoming.row_count:
            self._table.replace(
                incoming.rows,
                candidates,
                lambda df: latest_per_key(df, ADDRESS, LINE_ID_COLUMNS),
            )


class UpsertStore:
    """Upserts exports by key, so a key missing from newer exports keeps its last item.

    As with `ItemStore`, merges are idempotent and order-independent, and only the insights in a
    batch are read and written.
    """

    def __init__(self, workspace: Workspace, name: str = "merged_items") -> None:
        self._table = GroupedTable(
            workspace,
            name,
            f"{_ITEM_DDL}, first_exported_at timestamp_ntz",
            ITEM_ID_COLUMNS,
        )

    def items(self) -> DataFrame:
        """Return `(insight_name, item_key, item, exported_at, first_exported_at)` for each stored item."""
        return (
            self._table.snapshot()
            .rows()
            .rows.select(*ITEM_ID_COLUMNS, "item", "exported_at", "first_exported_at")
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the valid lines. For each key, the last line of the latest export replaces the entire item."""

        def deduplicate_items(df: DataFrame) -> DataFrame:
            latest = F.max(
                struct("exported_at", *LINE_ID_COLUMNS, "item", *ITEM_ID_COLUMNS)
            ).alias("latest")
            first_exported_at = F.min("first_exported_at").alias("first_exported_at")
            return (
                df.groupBy(ADDRESS)
                .agg(latest, first_exported_at)
                .select(ADDRESS, "latest.*", "first_exported_at")
            )

        snapshot = self._table.snapshot()
        insights = lines.select("insight_name").distinct()
        affected_insights = sized(
            insights.join(snapshot.groups.rows, "insight_name", "left"),
            part_numbers_metric(),
        )
        candidates = _to_items(filter_valid_lines(lines)).withColumn(
            "first_exported_at", col("exported_at")
        )
        if affected_insights.metrics["parts"]:
            candidates = candidates.unionByName(
                snapshot.rows(affected_insights).rows.drop(ADDRESS, PART)
            )
        if affected_insights.row_count:
            self._table.replace(affected_insights.rows, candidates, deduplicate_items)
