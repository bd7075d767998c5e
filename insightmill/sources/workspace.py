"""A catalog database with safe table overwrites: write new files, then point the table at them.

`INSERT OVERWRITE` truncates a table before its query has succeeded, and cannot read from the table it
writes to. Here a table keeps its old data until the new data is fully written.
"""

import atexit
import re
import threading
import time
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DataType, StructType

from insightmill.functions.text import quoted, sql_string_literal
from insightmill.operators.execution import Sized, size_metrics
from insightmill.sources import files, views
from insightmill.sources.layouts import PLAIN_ORC, SHARD, Layout
from insightmill.sources.versions import (
    DataFolder,
    TableVersion,
    read_version,
    scan_versions,
)

# How long a superseded version's files are retained for in-flight readers: the default and its config key.
GRACE_SECONDS = 15 * 60
GRACE_SETTING = "spark.insightmill.graceSeconds"

_SOURCE_COMMENT = "attached source"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# The current database is session state, which is shared across threads.
_current_database_lock = threading.RLock()
# State shared by all handles in this application, keyed by table folder: the table's lock, the staged files
# of uncommitted changes that wrote to it first, and its superseded paths with their replacement times.
_locks: dict[str, threading.RLock] = {}
_unpublished_paths: dict[str, set[str]] = defaultdict(set)
_replaced_paths: dict[str, deque[tuple[float, str]]] = defaultdict(deque)


def is_valid_name(name: str) -> bool:
    """Return whether the name is safe as both a catalog identifier and a folder name."""
    return re.fullmatch(r"\w+", name, re.ASCII) is not None


def require_valid_name(name: str) -> str:
    """Return the name, or raise `ValueError` if it is invalid."""
    if not is_valid_name(name):
        raise ValueError(
            f"{name!r} is not a valid name: use only ASCII letters, digits and underscores"
        )
    return name


def parse_columns(ddl: str) -> StructType:
    """Parse a DDL column list into a schema using Spark's parser."""
    schema = DataType.fromDDL(ddl)
    if not isinstance(schema, StructType) or not schema.fields:
        raise ValueError(f"not a column list: {ddl!r}")
    return schema


def _scratch_database(spark: SparkSession) -> str:
    database = f"scratch_{uuid.uuid4().hex}"
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_drop_scratch_database, spark, database)
    return database


def _drop_scratch_database(spark: SparkSession, database: str) -> None:
    if SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


class Workspace:
    """A catalog database stored under `root`. Its tables and views persist when it is reopened.

    Threads may write to different tables concurrently, but each table allows only one writer at a time.
    Any handle in any application may read concurrently: a scan is pinned to the version committed when it
    is created, and superseded files are retained for the grace period in the writer's `GRACE_SETTING`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "insights",
        *,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.read_only = read_only
        self.root = files.qualified(spark, root)
        self.database = require_valid_name(database)
        self._versions: dict[str, TableVersion | None] = {}
        self._registered: dict[str, TableVersion] = {}
        self._view_folder = f"{self.root}/views"
        self._views: dict[str, views.View] = {}
        self._unresolved_views: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_string_literal(self.root)}"
        )
        if (
            location := unquote(spark.catalog.getDatabase(database).locationUri)
        ) != self.root:
            raise ValueError(f"the database {database!r} already belongs to {location}")
        self._follow_names()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared scratch folder, for data needed only while the application runs."""
        return cls(
            spark, files.scratch_path(spark, "workspace"), _scratch_database(spark)
        )

    def separate(self, *, read_only: bool = False) -> "Workspace":
        """Open the workspace as another application would: with its own catalog database, sharing only the files."""
        return Workspace(
            self.spark, self.root, _scratch_database(self.spark), read_only=read_only
        )

    def separate_reader(self) -> "Workspace":
        """Return a read-only `separate` handle."""
        return self.separate(read_only=True)

    def reopened(self) -> "Workspace":
        """Return a new handle to the same workspace, without this handle's cached state."""
        return Workspace(self.spark, self.root, self.database, read_only=self.read_only)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(require_valid_name(name))}"

    def home(self, name: str) -> str:
        """Return the folder that holds a table's data folders and version manifests."""
        return f"{self.root}/tables/{require_valid_name(name)}"

    def lock(self, name: str) -> threading.RLock:
        """Return the lock that serializes commits to a table or view within this application."""
        return _locks.setdefault(self.home(name), threading.RLock())

    def table_names(self) -> list[str]:
        """List the names of all tables ever written to this workspace."""
        return files.list_names(self.spark, f"{self.root}/tables")

    def in_catalog(self, name: str) -> bool:
        """Return whether the catalog has a stored table, attached source or view with this name."""
        return is_valid_name(name) and self.spark.catalog.tableExists(
            self.qualified(name)
        )

    def is_own(self, name: str) -> bool:
        """Return whether the name (case-insensitive) is in the catalog and is not an attached source."""
        catalog = self.spark.catalog
        return (
            self.in_catalog(name)
            and catalog.getTable(self.qualified(name)).description != _SOURCE_COMMENT
        )

    def version(self, name: str) -> TableVersion | None:
        """Return the latest committed version of a stored table, or None if the table does not exist."""
        committed, _ = self._read_again(name)
        return committed if committed and committed.columns else None

    def stored_tables(self) -> DataFrame:
        """Return `(name, row_count, properties)` for every stored table."""
        if "tables" not in files.list_names(self.spark, self.root):
            return self.no_rows(
                "name string, row_count bigint, properties map<string,string>"
            )
        return scan_versions(self.spark, f"{self.root}/tables")

    def scan_table(
        self, name: str, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a whole table or view, or only the given `partitions` of a stored table."""
        if version := self.version(name):
            return self._scan(version, partitions)
        self._follow_names(name)
        return self.spark.table(self.qualified(name))

    def sized_table(self, name: str) -> Sized:
        """Read a keyed table with its write-time size statistics, for use in joins."""
        version = self.version(name)
        if not version or not version.layout.key:
            raise LookupError(f"there is no keyed table {name!r}")
        return self.sized_version(version)

    def sized_version(
        self, version: TableVersion, partitions: Iterable[object] | None = None
    ) -> Sized:
        """Read one version of a keyed table, or only the given `partitions`, with an upper bound on the size."""
        if partitions is not None:
            excluded = version.partitions.keys() - set(map(str, partitions))
            version = replace(version, folders=version.folders_without(excluded))
        return Sized(
            self._scan(version),
            version.row_count,
            sum(f.byte_count for f in version.folders),
        )

    def no_rows(self, ddl: str) -> DataFrame:
        """Return an empty DataFrame with the given schema."""
        return self.spark.sql(
            f"SELECT none.* FROM (SELECT CAST(NULL AS struct<{ddl}>) AS none) WHERE false"
        )

    def run_sql(
        self, statement: str, args: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run one SQL statement, binding `args` to its `:name` parameter markers.

        Unqualified table names resolve to this database. As usual in Spark, temporary views take precedence.
        """
        if self.read_only:
            self._follow_names(statement)
        return self._run(statement, args)

    def query(self, text: str) -> DataFrame:
        """Return the result of a query. Any other statement, such as DROP TABLE, is rejected before it runs."""
        self.run_sql(f"DESCRIBE QUERY {text}")
        return self.run_sql(text)

    def check_assignment(self, value_type: str, column_type: str) -> None:
        """Raise `ValueError` unless INSERT can store `value_type` values in a `column_type` column."""
        folder = files.scratch_path(self.spark, "trial")
        files.make_folder(self.spark, folder)
        with self.temporary_table(
            "trial", f"value {column_type}", PLAIN_ORC, folder
        ) as table:
            plan = self.spark.sql(
                f"EXPLAIN INSERT INTO {table} SELECT CAST(NULL AS {value_type})"
            ).first()[0]
        if "== Physical Plan ==" not in plan:
            raise ValueError(f"{value_type} cannot be stored as {column_type}")

    @contextmanager
    def temporary_table(
        self, name: str, columns: str, layout: Layout, folder: str
    ) -> Iterator[str]:
        """Temporarily register a folder as a catalog table, to insert into it or plan a scan of it."""
        table = self.qualified(f"{name}__new_{uuid.uuid4().hex[:12]}")
        self._allow_buckets(layout)
        self.spark.sql(layout.create_statement(table, columns, folder))
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def attach(
        self, name: str, path: str, format: str = "parquet", columns: str | None = None
    ) -> None:
        """Register existing files as an external source table. The workspace never modifies or deletes them."""
        table = self.qualified(name)
        if self.in_catalog(name):
            if self.is_own(name):
                raise ValueError(
                    f"the name {name!r} is taken by a table or view that is no attached source"
                )
            self.spark.sql(f"DROP TABLE {table}")
        schema_clause = f"({parse_columns(columns).toDDL()})" if columns else ""
        location = sql_string_literal(files.qualified(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {table} {schema_clause} USING {require_valid_name(format)} "
            f"COMMENT '{_SOURCE_COMMENT}' LOCATION {location}"
        )
        if self._unresolved_views:
            self._follow_names(" ".join(self._unresolved_views))

    def create_table(self, name: str, ddl: str, layout: Layout = PLAIN_ORC) -> bool:
        """Create an empty table from a DDL column list if it does not exist, and return whether it was created."""
        if self.version(name):
            return False
        number = self.next_number(name)
        columns = parse_columns(ddl).toDDL()
        folders = []
        if not layout.partition_by:
            folder = files.allocate_path(self.home(name), "data")
            files.make_folder(self.spark, folder)
            folders.append(DataFolder(folder.rpartition("/")[2]))
        self.publish(TableVersion(name, number, columns, layout, folders))
        return True

    def insert_select(self, name: str, query: str) -> int:
        """Append a query's rows and return their count. Columns are matched by position and aliases are ignored.

        Nothing is appended if the query has too few columns or a value does not fit its column type.
        """
        version = self._existing(name)
        if version.layout.key or version.layout.partition_by:
            raise ValueError(
                f"{name!r} is keyed or partitioned, so rows cannot simply be appended"
            )
        number = self.next_number(name)
        observation = Observation()
        df = self.query(query)
        df.observe(observation, size_metrics(df.schema)[0]).write.insertInto(
            self.qualified(name)
        )
        inserted_count = observation.get["row_count"]
        folder = replace(
            version.folders[0], row_count=version.row_count + inserted_count
        )
        self.publish(replace(version, number=number, folders=[folder]))
        return inserted_count

    def refresh_table(self, name: str, ddl: str, query: str) -> int:
        """Overwrite a table's schema and data, matching columns by position, and return the row count."""
        with Change(self) as change:
            return change.write(name, self.query(query), ddl=ddl)

    def promote_snapshot(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table's data, matching columns by position and preserving its schema and layout."""
        version = self._existing(name)
        with Change(self) as change:
            return change.write(name, rows, version.layout, ddl=version.columns)

    def replace_table(
        self, name: str, rows: DataFrame, layout: Layout = PLAIN_ORC
    ) -> int:
        """Create or overwrite a table with `rows`, which may be derived from the table itself."""
        with Change(self) as change:
            return change.write(name, rows, layout)

    def replace_partitions(
        self, name: str, rows: DataFrame, layout: Layout, emptied: Iterable[object] = ()
    ) -> int:
        """Overwrite the partitions present in `rows` or listed in `emptied`, leaving the others untouched."""
        with Change(self) as change:
            return change.write(name, rows, layout, partitions=emptied)

    def drop_partitions(self, name: str, partitions: Collection[object]) -> None:
        """Drop the given partitions, ignoring any that do not exist."""
        with self.lock(name):
            if partitions and (
                to_drop := self._existing(name).partitions.keys()
                & set(map(str, partitions))
            ):
                number = self.next_number(name)
                version = self._existing(name)
                self.publish(
                    replace(
                        version, number=number, folders=version.folders_without(to_drop)
                    )
                )

    def drop_table(self, name: str) -> None:
        """Drop a stored table for all applications, if it exists. Its files become `leftovers`."""
        if self.version(name):
            self.publish(TableVersion(name, self.next_number(name), "", PLAIN_ORC, []))

    def publish_view(self, name: str, query: str, *, listed: bool = True) -> None:
        """Create or replace a saved view. The view reflects later refreshes of its tables.

        The definition is stored in the workspace, so every application that opens it sees the view. Use
        unqualified table names, because another application may use a different database name.
        """
        self._check_writable(name)
        view = views.View(name, query, listed)
        with self.lock(name):
            self._register_view(view)
            views.save_view(self.spark, self._view_folder, view)

    def drop_view(self, name: str) -> None:
        """Drop a saved view if it exists."""
        self._check_writable(name)
        if self.has_view(name):
            self._register_view(views.View(name, None))
            views.save_view(self.spark, self._view_folder, views.View(name, None))

    def has_view(self, name: str) -> bool:
        """Return whether a saved view with this name exists."""
        view = views.read_view(self.spark, self._view_folder, require_valid_name(name))
        return bool(view and view.query)

    def saved_queries(self) -> DataFrame:
        """Return `(name, query)` for every listed view, regardless of which application saved it."""
        if "views" not in files.list_names(self.spark, self.root):
            return self.no_rows(views.COLUMNS)
        return views.scan_views(self.spark, self._view_folder)

    def leftovers(self, name: str) -> list[str]:
        """List the orphan paths in a table's folder: files that were superseded or never committed."""
        version = self._read_again(name)[0]
        table_dir = self.home(name)
        paths = files.list_names(self.spark, table_dir)
        for folder in (
            version.folders if version and version.layout.partition_by else ()
        ):
            entries = files.list_names(self.spark, f"{table_dir}/{folder.name}")
            paths += [f"{folder.name}/{entry}" for entry in entries if "=" in entry]
        referenced_paths = version.paths if version else set()
        return [f"{table_dir}/{path}" for path in paths if path not in referenced_paths]

    def discard_leftovers(self, name: str) -> list[str]:
        """Delete the orphan paths this application wrote, ignoring the grace period, and return those that remain."""
        return [
            path for path in self.leftovers(name) if not files.discard(self.spark, path)
        ]

    def discard_unpublished(self, name: str) -> None:
        """Delete the staged files of this application's aborted changes that wrote to this table first.

        These files were never visible to readers.
        """
        while folders := _unpublished_paths[self.home(name)]:
            files.discard(self.spark, folders.pop())

    def next_number(self, name: str) -> int:
        """Return a table's next version number. The name must not be used by another catalog object."""
        self._check_writable(name)
        with self.lock(name):
            committed, last_number = self._read_again(name)
            if last_number > (committed.number if committed else 0):
                # The previous writer crashed mid-commit and may have left the catalog ahead of the manifest.
                self._undo_unfinished_switch(name, committed)
            elif committed:
                self._follow(name, committed)
            if not (committed and committed.columns) and self.in_catalog(name):
                raise ValueError(
                    f"the name {name!r} is taken by a source, a view or another table"
                )
        return last_number + 1

    def publish(self, version: TableVersion) -> None:
        """Commit a fully written version and delete the table's superseded files whose grace period has expired."""
        table_dir = self.home(version.name)
        grace_secs = float(self.spark.conf.get(GRACE_SETTING, str(GRACE_SECONDS)))
        with self.lock(version.name):
            previous = self._read_again(version.name)[0]
            cleanup_queue = _replaced_paths[table_dir]
            self._switch(version, previous)
            while (
                cleanup_queue and cleanup_queue[0][0] + grace_secs <= time.monotonic()
            ):
                files.discard(self.spark, cleanup_queue.popleft()[1])
            superseded_paths = (
                sorted(previous.paths - version.paths) if previous else ()
            )
            cleanup_queue.extend(
                (time.monotonic(), f"{table_dir}/{path}") for path in superseded_paths
            )

    def _check_writable(self, name: str) -> None:
        if self.read_only:
            raise PermissionError(
                f"cannot write {name!r}: the workspace was opened read-only"
            )

    def _run(self, statement: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        catalog = self.spark.catalog
        with _current_database_lock:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(statement, dict(args) if args else None)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _read_again(self, name: str) -> tuple[TableVersion | None, int]:
        """Reload a table's committed version, which may be a tombstone, and its last allocated version number."""
        with self.lock(name):
            self._versions[name], last_number = read_version(
                self.spark, self.home(name), self._versions.get(name)
            )
            return self._versions[name], last_number

    def _scan(
        self, version: TableVersion, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a version's files directly, because the table's catalog entry may be mid-commit."""
        table_dir = self.home(version.name)
        layout = version.layout
        columns = re.sub(r"\b(VAR)?CHAR\(\d+\)", "STRING", version.columns)
        paths, options = [folder.name for folder in version.folders], layout.options
        if layout.partition_by:
            locations = version.partitions
            selected = (
                locations.keys()
                if partitions is None
                else locations.keys() & set(map(str, partitions))
            )
            # Partitions span the folders of several writes, which Spark rejects without these options.
            options = {
                **options,
                "basePath": table_dir,
                "ignoreInvalidPartitionPaths": "true",
            }
            paths = [locations[value] for value in sorted(selected)]
        if not paths:
            return self.no_rows(columns).drop(SHARD)
        if layout.bucket_by:
            # Spark gets bucketing metadata only from a catalog table.
            scan_layout = replace(layout, options=options, partition_by=None)
            with self.temporary_table(
                version.name, columns, scan_layout, files.build_glob(table_dir, paths)
            ) as table:
                return self.spark.table(table)
        reader = (
            self.spark.read.format(layout.format).schema(columns).options(**options)
        )
        return reader.load([f"{table_dir}/{path}" for path in paths]).drop(SHARD)

    def _follow_names(self, statement: str | None = None) -> None:
        """Sync published tables and views into this catalog: all of them, or only those `statement` references.

        This is needed when applications do not share a metastore.
        """
        pending_tables = {name.lower(): name for name in self.table_names()}
        pending_views = set(files.list_names(self.spark, self._view_folder))

        def sync_references(text: str) -> None:
            for token in re.findall(r"\w+", text.lower()):
                if (name := pending_tables.pop(token, None)) and (
                    name in self._registered or not self.in_catalog(name)
                ):
                    if committed := self._read_again(name)[0]:
                        self._follow(name, committed)
                if token in pending_views:
                    pending_views.remove(token)
                    if view := views.read_view(self.spark, self._view_folder, token):
                        sync_references(view.query or "")
                        self._follow_view(view)

        sync_references(
            " ".join([*pending_tables, *pending_views])
            if statement is None
            else statement
        )

    def _follow(self, name: str, committed: TableVersion) -> None:
        with self.lock(name):
            registered = self._registered.get(name)
            if (
                registered.number != committed.number
                if registered
                else not self.in_catalog(name)
            ):
                self._register(committed, None)

    def _follow_view(self, view: views.View) -> None:
        """Sync a view into the catalog. A view over a source that is not attached yet is retried later."""
        registered = self._views.get(view.name.lower())
        try:
            if registered != view if registered else not self.in_catalog(view.name):
                self._register_view(view)
            self._unresolved_views.discard(view.name)
        except AnalysisException:
            self._unresolved_views.add(view.name)

    def _register_view(self, view: views.View) -> None:
        qualified_name = self.qualified(view.name)
        if view.query is None:
            self._run(f"DROP VIEW IF EXISTS {qualified_name}")
        else:
            self._run(
                f"CREATE OR REPLACE VIEW {qualified_name} WITH SCHEMA EVOLUTION AS {view.query}"
            )
        self._views[view.name.lower()] = view

    def _allow_buckets(self, layout: Layout) -> None:
        """Raise Spark's bucket limit if needed. At 50,000 rows per bucket, it caps exports at five billion rows."""
        if layout.buckets and layout.buckets > int(
            self.spark.conf.get(_MAX_BUCKETS_SETTING)
        ):
            self.spark.conf.set(_MAX_BUCKETS_SETTING, layout.buckets)

    def _switch(self, version: TableVersion, previous: TableVersion | None) -> None:
        table_dir = self.home(version.name)
        pending_path = f"{table_dir}/{version.file_name(pending=True)}"
        with self.lock(version.name):
            files.write_new(self.spark, pending_path, version.to_bytes())
            try:
                self._register(version, previous)
                files.rename(
                    self.spark, pending_path, f"{table_dir}/{version.file_name()}"
                )
            except Exception:
                self._undo_unfinished_switch(version.name, previous)
                raise
            self._versions[version.name] = version

    def _register(self, version: TableVersion, previous: TableVersion | None) -> None:
        self._allow_buckets(version.layout)
        for statement in version.statements(
            self.qualified(version.name), self.home(version.name), previous
        ):
            self.spark.sql(statement)
        self._registered[version.name] = version

    def _undo_unfinished_switch(
        self, name: str, committed: TableVersion | None
    ) -> None:
        if committed:
            self._register(committed, None)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _existing(self, name: str) -> TableVersion:
        if version := self.version(name):
            return version
        raise LookupError(f"there is no stored table {name!r}")


class Change:
    """Staged writes to one or more tables, committed only when the `with` block has completed them all.

    An error in the block discards the staged files. `before_publish` is called between the last write and the
    first commit. Tables commit in reverse write order, so once the first write is visible, so are the rest.
    """

    def __init__(
        self, workspace: Workspace, before_publish: Callable[[], None] = lambda: None
    ) -> None:
        self.workspace = workspace
        self._before_publish = before_publish
        self._owner: str | None = None
        self._folders: list[str] = []
        self._written: dict[str, tuple[str, StructType, Layout]] = {}
        self._steps: list[Callable[[], None]] = []
        self._guarded: set[str] = set()

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if error is None:
            self._before_publish()
        _unpublished_paths[self._owner].difference_update(self._folders)
        if error is not None:
            for folder in self._folders:
                files.discard(self.workspace.spark, folder)
            return
        with ExitStack() as lock_stack:
            for name in sorted(self._guarded):
                lock_stack.enter_context(self.workspace.lock(name))
            for callback in reversed(self._steps):
                callback()

    def on_publish(
        self, callback: Callable[[], None], guard: str | None = None
    ) -> None:
        """Register a callback to run after all later writes commit. The lock for `guard` is held across all commits."""
        self._steps.append(callback)
        self._guarded.update([guard] if guard else [])

    def write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = PLAIN_ORC,
        *,
        ddl: str | None = None,
        partitions: Iterable[object] | None = None,
    ) -> int:
        """Stage a table's new data and return the row count.

        With `ddl`, columns are matched to that schema by position, with the same type checks as INSERT.
        With `partitions`, only those partitions and the ones present in `rows` are overwritten, in whichever
        table version is current at commit time.
        """
        workspace = self.workspace
        number = workspace.next_number(name)
        schema = parse_columns(ddl) if ddl is not None else rows.schema.toNullable()
        columns = schema.toDDL()
        folder = files.allocate_path(workspace.home(name), "data")
        self._folders.append(folder)
        self._owner = self._owner or workspace.home(name)
        _unpublished_paths[self._owner].add(folder)

        observation = Observation()
        metrics = size_metrics(rows.schema if layout.key else StructType())
        observed_df = layout.distribute(rows).observe(observation, *metrics)
        if ddl is not None or layout.bucket_by:
            files.make_folder(workspace.spark, folder)
            with workspace.temporary_table(name, columns, layout, folder) as table:
                observed_df.write.insertInto(table)
                schema = workspace.spark.table(table).schema
        else:
            layout.write(observed_df, folder)
        self._written[name] = folder, schema, layout

        data_folder = DataFolder(folder.rpartition("/")[2], **observation.get)
        folders = (
            self._filled_partitions(folder, data_folder)
            if layout.partition_by
            else [data_folder]
        )
        version = TableVersion(name, number, columns, layout, folders)
        self.on_publish(
            lambda: (
                workspace.publish(version)
                if partitions is None
                else self._merge(version, partitions)
            )
        )
        return data_folder.row_count

    def folder(self, name: str) -> str:
        """Return the folder that holds a table's staged files."""
        return self._written[name][0]

    def read(self, name: str) -> DataFrame:
        """Read a table's staged rows, for use as input to a later write in this change."""
        folder, schema, layout = self._written[name]
        return (
            self.workspace.spark.read.schema(schema)
            .options(**layout.options)
            .load(folder, layout.format)
        )

    def _filled_partitions(self, folder: str, data: DataFolder) -> list[DataFolder]:
        spark = self.workspace.spark
        if partition_values := [
            entry.partition("=")[2]
            for entry in files.list_names(spark, folder)
            if "=" in entry
        ]:
            return [replace(data, partitions=partition_values)]
        files.discard(spark, folder)
        return []

    def _merge(self, staged: TableVersion, emptied: Iterable[object]) -> None:
        workspace = self.workspace
        with workspace.lock(staged.name):
            number = workspace.next_number(staged.name)
            previous = workspace.version(staged.name)
            retained_folders = (
                previous.folders_without([*map(str, emptied), *staged.partitions])
                if previous
                else []
            )
            workspace.publish(
                replace(
                    staged, number=number, folders=[*retained_folders, *staged.folders]
                )
            )
