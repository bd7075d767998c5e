"""A workspace's view definitions, persisted as small numbered files independently of any catalog."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from insightmill.sources import files

COLUMNS = "name string, query string"
_RECORD_PREFIX = "text-"


class View(NamedTuple):
    """A named query, or a tombstone if `query` is None. Views that only expose a store are not `listed`."""

    name: str
    query: str | None
    listed: bool = False


def read_view(spark: SparkSession, views_dir: str, name: str) -> View | None:
    """Return the latest saved definition of a view, if any. Names are case-insensitive, as in the catalog."""
    record_paths = _list_record_paths(spark, views_dir, name)
    return (
        View(**json.loads(files.read_bytes(spark, record_paths[-1])))
        if record_paths
        else None
    )


def save_view(spark: SparkSession, views_dir: str, view: View) -> None:
    """Save a view definition, superseding any with the same name. The write is atomic and idempotent."""
    if read_view(spark, views_dir, view.name) != view:
        view_dir = f"{views_dir}/{view.name.lower()}"
        number = len(_list_record_paths(spark, views_dir, view.name))
        staging_path = files.allocate_path(view_dir, "_draft")
        files.write_new(spark, staging_path, json.dumps(view._asdict()).encode())
        files.rename(
            spark, staging_path, f"{view_dir}/{_RECORD_PREFIX}{number:010d}.json"
        )


def scan_views(spark: SparkSession, views_dir: str) -> DataFrame:
    """Return the latest definition of every listed view, with the `COLUMNS` schema."""
    records_df = spark.read.schema(f"{COLUMNS}, listed boolean").json(
        views_dir, recursiveFileLookup=True
    )
    versioned_df = records_df.selectExpr(
        "lower(name) AS home", "struct(*) AS view", "_metadata.file_name"
    )
    latest_df = versioned_df.groupBy("home").agg(
        max_by("view", "file_name").alias("view")
    )
    return latest_df.where("view.listed").select("view.name", "view.query")


def _list_record_paths(spark: SparkSession, views_dir: str, name: str) -> list[str]:
    view_dir = f"{views_dir}/{name.lower()}"
    return [
        f"{view_dir}/{entry}"
        for entry in files.list_names(spark, view_dir)
        if entry.startswith(_RECORD_PREFIX)
    ]
