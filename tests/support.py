"""Shared test helpers."""

import io
import json
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Disable automatic broadcast joins, since production tables may be too large to broadcast.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def _hashable(value):
    if isinstance(value, dict):
        return tuple(map(_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    if isinstance(value, float) and math.isnan(value):
        return "not a number"
    return value


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        map(_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return duckdb_result(data_dir, sql)[1]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = duckdb_result(data_dir, sql)
    assert result.columns == columns
    assert_rows(result, rows)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_definition(
    name: str, query: str = "SELECT 1", ddl: str = "n int", **config
) -> dict[str, bytes]:
    """Build the config, query and DDL files of an active definition, keyed by path."""
    config_fields = {"version": "1", "run_code": "RUN", **config}
    contents = {
        "config.json": json.dumps(config_fields),
        f"{name}.hql": query,
        f"{name}.ddl": ddl,
    }
    return {f"{name}/{filename}": text.encode() for filename, text in contents.items()}


def make_listing(spark, *folders: dict[str, bytes]) -> DataFrame:
    merged = {path: content for folder in folders for path, content in folder.items()}
    return make_df(spark, "file_path string, file_bytes binary", merged.items())


def write_tree(root: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def data_files(directory: str) -> set[Path]:
    return set(local(directory).rglob("part-*"))
