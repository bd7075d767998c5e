"""Table version manifests: small numbered files that list a table's data folders and are stored next to them.

Manifests let a new application discover tables without a metastore, and repair the
catalog if the previous application crashed in the middle of a commit.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from insightmill.functions.text import quoted, sql_string_literal
from insightmill.sources import files
from insightmill.sources.layouts import Layout

_PREFIX = "version-"
_COMMITTED = ".json"
_PENDING = ".pending"


@dataclass(frozen=True)
class DataFolder:
    """The files produced by one write. `partitions` lists only its partitions that are still in use."""

    name: str
    row_count: int = 0
    byte_count: int = 0
    partitions: Sequence[str] = ()


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Only partitioned tables have multiple folders, and a dropped table has no columns."""

    name: str
    number: int
    columns: str
    layout: Layout
    folders: Sequence[DataFolder]

    @property
    def row_count(self) -> int:
        """The total row count, which includes overwritten partitions until their whole folder is replaced."""
        return sum(folder.row_count for folder in self.folders)

    @property
    def partitions(self) -> dict[str, str]:
        """A mapping from each partition value, as a string, to its relative path."""
        column = self.layout.partition_by
        return {
            value: f"{f.name}/{column}={value}"
            for f in self.folders
            for value in f.partitions
        }

    @property
    def paths(self) -> set[str]:
        """The relative paths of this version's manifest, data folders and partitions."""
        return {
            self.file_name(),
            *(folder.name for folder in self.folders),
            *self.partitions.values(),
        }

    def folders_without(self, partitions: Iterable[str]) -> list[DataFolder]:
        """Return the folders that remain in use after excluding the given partitions."""
        excluded = set(partitions)
        pruned = [
            replace(f, partitions=[p for p in f.partitions if p not in excluded])
            for f in self.folders
        ]
        return [folder for folder in pruned if folder.partitions]

    def file_name(self, pending: bool = False) -> str:
        """Return the manifest file name. A manifest is `pending` until the catalog has been updated."""
        return f"{_PREFIX}{self.number:010d}{_PENDING if pending else _COMMITTED}"

    def to_bytes(self) -> bytes:
        """Serialize the manifest as JSON."""
        return json.dumps(asdict(self)).encode()

    def statements(
        self, table: str, table_dir: str, previous: "TableVersion | None"
    ) -> list[str]:
        """Return the DDL statements that migrate the catalog from the `previous` version to this one.

        The table stays visible to readers unless its schema or layout changes, in which case it is recreated.
        """
        if not self.columns:
            return [f"DROP TABLE IF EXISTS {table}"]
        location = (
            table_dir
            if self.layout.partition_by
            else f"{table_dir}/{self.folders[0].name}"
        )
        create_sql = self.layout.create_statement(table, self.columns, location)
        if (
            previous
            and previous.layout.create_statement(table, previous.columns, location)
            == create_sql
        ):
            existing = previous.partitions
            set_location = [
                f"ALTER TABLE {table} SET LOCATION {sql_string_literal(location)}"
            ]
            table_ddl = [] if self.layout.partition_by else set_location
        else:
            existing, table_ddl = {}, [f"DROP TABLE IF EXISTS {table}", create_sql]
        return table_ddl + [
            f"ALTER TABLE {table} {clause}"
            for clause in self._partition_clauses(table_dir, existing)
        ]

    def _partition_clauses(self, table_dir: str, existing: dict[str, str]) -> list[str]:
        def format_spec(value: str) -> str:
            return f"PARTITION ({quoted(self.layout.partition_by)} = {sql_string_literal(value)})"

        target = self.partitions
        locations = {
            v: sql_string_literal(f"{table_dir}/{p}")
            for v, p in target.items()
            if existing.get(v) != p
        }
        clauses = [
            f"{format_spec(v)} SET LOCATION {location}"
            for v, location in locations.items()
            if v in existing
        ]
        if added := [
            f"{format_spec(v)} LOCATION {location}"
            for v, location in locations.items()
            if v not in existing
        ]:
            clauses.append("ADD " + " ".join(added))
        if dropped := [format_spec(v) for v in existing if v not in target]:
            clauses.append("DROP " + ", ".join(dropped))
        return clauses


def read_version(
    spark: SparkSession, path: str, cached: TableVersion | None = None
) -> tuple[TableVersion | None, int]:
    """Return the latest committed version at `path` (`cached` if still current) and the last allocated number."""
    manifests = [
        name for name in files.list_names(spark, path) if name.startswith(_PREFIX)
    ]
    last_number = (
        int(manifests[-1].removeprefix(_PREFIX).partition(".")[0]) if manifests else 0
    )
    committed = [name for name in manifests if name.endswith(_COMMITTED)]
    if not committed:
        return None, last_number
    if cached and cached.file_name() == committed[-1]:
        return cached, last_number
    manifest = json.loads(files.read_bytes(spark, f"{path}/{committed[-1]}"))
    # Backward compatibility: earlier releases stored this writer option under a different name.
    manifest["layout"].pop("gather_partitions", None)
    manifest |= {
        "layout": Layout(**manifest["layout"]),
        "folders": [DataFolder(**f) for f in manifest["folders"]],
    }
    return TableVersion(**manifest), last_number


def scan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return `(name, row_count, properties)` for the latest committed version of each table under `tables_dir`."""
    schema = """name string, number bigint, columns string, layout struct<properties map<string,string>>,
        folders array<struct<row_count bigint>>"""
    # A concurrent build that fails deletes its folder, so files can disappear during the scan.
    reader = spark.read.schema(schema).option("ignoreMissingFiles", True)
    manifests_df = reader.json(
        tables_dir, recursiveFileLookup=True, pathGlobFilter=f"{_PREFIX}*{_COMMITTED}"
    )
    row_count_expr = "aggregate(folders.row_count, 0L, (sum, rows) -> sum + rows)"
    latest = expr(
        f"max_by(struct({row_count_expr} AS row_count, layout.properties, columns), number) AS latest"
    )
    return (
        manifests_df.groupBy("name")
        .agg(latest)
        .select("name", "latest.*")
        .where("columns <> ''")
        .drop("columns")
    )
