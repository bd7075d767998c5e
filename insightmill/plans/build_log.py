"""The build log, which also stores the completion markers.

An insight is complete while its latest entry is 'built' or 'restored'. Clearing a marker just appends
another entry, so markers can be set and cleared for any number of insights without deleting files.
"""

import json
import threading
import time
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from insightmill.sources import files
from insightmill.sources.workspace import Workspace

CLEARED = "cleared"
BUILT = "built"
FAILED = "failed"
BLOCKED = "blocked"
RESTORED = "restored"
# After this event, an insight is treated as never built.
RETIRED = "retired"
# Approximate upper bound on the number of log files a run reads, regardless of the log's size.
FILES_PER_DIGEST = 24

_BUILT_OR_RETIRED_AT = f"IF(event IN ('{BUILT}', '{RETIRED}'), logged_at, NULL)"
_BUILD_LOG_DDL = """insight_name string, event string, run_id string, logged_at bigint, csum string,
    row_count bigint, column_count int, item_count bigint, unservable_columns array<string>, error string"""


class BuildLog:
    """Per-run reader and writer for a workspace's build log. `logged_at` is in nanoseconds since the Unix epoch."""

    def __init__(self, workspace: Workspace) -> None:
        self.spark = workspace.spark
        self.folder = f"{workspace.root}/build_log"
        self._digests = f"{workspace.root}/build_log_digests"
        self.run_id = uuid.uuid4().hex
        self._lock = threading.Lock()
        self._last_time = 0
        self._last_events: dict[str, str] = {}
        self._loose_files: dict[str, str] = {}
        files.make_folder(self.spark, self.folder)

    def record(self, insight: str, event: str, **details: Any) -> None:
        """Write one entry immediately and atomically, without a Spark job."""
        self.record_all(event, {insight: details})

    def record_all(self, event: str, details: Mapping[str, Mapping[str, Any]]) -> None:
        """Write an entry for each insight in `details`, skipping consecutive duplicate 'cleared' events."""
        metadata = self._stamp(event)
        names = [
            name
            for name in details
            if not event == self._last_events.get(name) == CLEARED
        ]
        if not names:
            return
        lines = "".join(
            json.dumps({"insight_name": name, **metadata, **details[name]}) + "\n"
            for name in names
        )
        self._loose_files[self._write(metadata["logged_at"], lines)] = lines
        self._last_events |= dict.fromkeys(names, event)

    def merge_files(self) -> None:
        """Compact this run's entries into one file, so the file count grows per run rather than per build."""
        unmerged_files, self._loose_files = self._loose_files, {}
        if len(unmerged_files) > 1:
            self._write(self._tick(), "".join(unmerged_files.values()))
            for path in unmerged_files:
                files.discard(self.spark, path)

    def clear_markers(self, insights: DataFrame) -> None:
        """Clear the completion marker of every `insight_name` in `insights`, recording the target `csum` if present."""
        self._record_rows(CLEARED, insights)

    def restore_markers(self, insights: DataFrame) -> None:
        """Restore the completion marker of every `insight_name` in `insights`, as its last build is valid again."""
        self._record_rows(RESTORED, insights)

    def condense(self) -> None:
        """Once enough files accumulate, write a digest of the entries `summary` needs, so it can skip those files."""
        paths = self._recent_paths()
        if len(paths) <= FILES_PER_DIGEST:
            return
        last_build = f"max_by(entry, {_BUILT_OR_RETIRED_AT})"
        retained_entries = expr(
            f"array_compact(array(max_by(entry, logged_at), {last_build})) AS needed"
        )
        by_insight = (
            self._read(paths)
            .selectExpr("*", "struct(*) AS entry")
            .groupBy("insight_name")
        )
        staging_path = files.allocate_path(self._digests, "_draft")
        by_insight.agg(retained_entries).select(inline("needed")).write.json(
            staging_path
        )
        files.rename(
            self.spark,
            staging_path,
            f"{self._digests}/{paths[-1].rpartition('/')[2]}-{self.run_id}",
        )

    def entries(self) -> DataFrame:
        """Return the entries of all runs. A run that crashed while merging its files may have left duplicates."""
        return self._read([self.folder])

    def summary(self) -> DataFrame:
        """Return one row per `insight_name` in the log.

        last: `event` and `csum` of its latest entry; 'cleared' means that a rebuild is pending.
        built: `csum`, the row, column and item counts, and the `unservable_columns` of its last successful build.
        this_run: `event` and `error` of its latest entry from this run, if any.
        """
        build_struct = (
            "struct(csum, row_count, column_count, item_count, unservable_columns)"
        )
        return (
            self._read(self._recent_paths() or [self.folder])
            .groupBy("insight_name")
            .agg(
                expr("max_by(struct(event, csum), logged_at) AS last"),
                expr(
                    f"max_by(IF(event = '{BUILT}', {build_struct}, NULL), {_BUILT_OR_RETIRED_AT}) AS built"
                ),
                expr(
                    f"max_by(struct(event, error), IF(run_id = '{self.run_id}', logged_at, NULL)) AS this_run"
                ),
            )
        )

    def completed(self) -> DataFrame:
        """Return the summary of insights that have a completion marker, with their `completed_builds` count."""
        builds = self.entries().where(f"event = '{BUILT}'").groupBy("insight_name")
        counts_df = builds.agg(
            expr("CAST(count(DISTINCT run_id, logged_at) AS int) AS completed_builds")
        )
        return (
            self.summary()
            .where(col("last.event").isin(BUILT, RESTORED))
            .join(counts_df, "insight_name")
        )

    def _recent_paths(self) -> list[str]:
        """Return the paths of the latest digest, named after the last file it covers, and of all newer log files."""
        latest_digest = [
            name
            for name in files.list_names(self.spark, self._digests)
            if name[0].isdigit()
        ][-1:]
        newer_files = [
            name
            for name in files.list_names(self.spark, self.folder)
            if name[0].isdigit() and [name] > latest_digest
        ]
        return [
            *(f"{self._digests}/{name}" for name in latest_digest),
            *(f"{self.folder}/{name}" for name in newer_files),
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_BUILD_LOG_DDL).json(
            paths, recursiveFileLookup=True
        )

    def _record_rows(self, event: str, insights: DataFrame) -> None:
        metadata = self._stamp(event)
        available_cols = [
            name for name in ("insight_name", "csum") if name in insights.columns
        ]
        entries_df = insights.select(
            *available_cols,
            *(lit(value).alias(name) for name, value in metadata.items()),
        )
        entries_df.write.json(f"{self.folder}/{metadata['logged_at']}-{self.run_id}")

    def _write(self, timestamp_ns: int, lines: str) -> str:
        temp_path, final_path = (
            f"{self.folder}/{prefix}{timestamp_ns}-{self.run_id}.json"
            for prefix in ("_", "")
        )
        files.write_new(self.spark, temp_path, lines.encode())
        files.rename(self.spark, temp_path, final_path)
        return final_path

    def _stamp(self, event: str) -> dict[str, str | int]:
        return {"event": event, "run_id": self.run_id, "logged_at": self._tick()}

    def _tick(self) -> int:
        with self._lock:
            self._last_time = max(time.time_ns(), self._last_time + 1)
            return self._last_time
