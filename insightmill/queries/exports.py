"""Queries that export tables and load exports into keyed stores."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from insightmill.operators.execution import sized
from insightmill.operators.fingerprints import fingerprint
from insightmill.operators.joins import join_many_to_one
from insightmill.operators.records import (
    filter_valid_json,
    filter_valid_key,
    parse_json_decimal,
)
from insightmill.operators.sizing import plan_buckets
from insightmill.plans import export_folders, keyed_tables
from insightmill.plans.export_lines import (
    ITEM_ID_COLUMNS,
    LINE_ID_COLUMNS,
    validate_lines,
    get_latest_export_lines,
)
from insightmill.plans.item_store import ItemStore, UpsertStore, Quarantine
from insightmill.sources import files
from insightmill.sources.datasets import (
    read_for_parsing,
    read_table,
    create_scratch_workspace,
)
from insightmill.sources.json_lines import (
    parse_record_sql,
    scan_json_lines,
    write_json_lines,
)
from insightmill.sources.layouts import bucket_of_file
from insightmill.sources.results import export_results, read_results
from insightmill.sources.workspace import Change, Workspace

_LANDED_EARLY_FILTER = "landed_at < TIMESTAMP_NTZ '2025-03-17'"


def plan_export_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and planned export bucket count for each large table."""
    plan_dfs = [
        plan_buckets(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in (
            "site_visits",
            "lookup_requests",
            "export_lines",
            "orders",
            "lineitem",
        )
    ]
    return reduce(DataFrame.union, plan_dfs)


def export_json_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the visits twice, overwriting the first export, and read the rows back with their bucket IDs."""
    workspace = Workspace.scratch(spark)
    visits_df = read_table(spark, data_dir, "site_visits")
    for _ in range(2):
        with Change(workspace) as change:
            bucket_count = keyed_tables.export_json_buckets(
                change, visits_df, "site_visits", "account_ref", split_buckets=False
            )
    workspace.discard_leftovers("site_visits" + keyed_tables.EXPORT_SUFFIX)
    export_df = workspace.scan_table("site_visits" + keyed_tables.EXPORT_SUFFIX)
    return export_df.select(
        "*",
        lit(bucket_count).alias("bucket_count"),
        bucket_of_file().alias("bucket_id"),
    )


def export_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV archive of the purchases query after three runs, two of them in the same hour."""
    workspace = create_scratch_workspace(spark, data_dir, "site_visits")
    archive_path = f"{workspace.root}/results"
    query = "SELECT visit_id, product, amount, tags, note FROM site_visits WHERE amount IS NOT NULL"
    purchases_df = workspace.run_sql(query)
    for run_time in (
        datetime(2025, 3, 31, 9, 15),
        datetime(2025, 3, 31, 9, 45),
        datetime(2025, 4, 1, 0, 5),
    ):
        export_results(purchases_df, archive_path, "purchases", run_time)
    return read_results(spark, archive_path, "purchases", purchases_df.schema)


def exported_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the run notices, whose bodies are themselves JSON, through gzipped JSON Lines files."""
    notices_df = read_table(spark, data_dir, "run_notices")
    lines_df = scan_json_lines(
        spark, write_json_lines(notices_df, files.scratch_path(spark, "notices"))
    )
    return lines_df.selectExpr(
        f"inline(array({parse_record_sql('line_text', notices_df.schema)}))"
    )


def load_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every export as gzip files, load them into the keyed stores and return the stored items."""
    store = ItemStore(Workspace.scratch(spark))
    lines_df = read_table(spark, data_dir, "export_lines")
    root = f"{store.workspace.root}/exports"
    export_folders.load_export_folders(
        store, export_folders.write_export_folders(lines_df, root, labelled=True)
    )
    return store.items().rows.select(*ITEM_ID_COLUMNS, "item")


def load_export_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each insight's latest export from a directory tree using its configured key and return the items."""
    store = ItemStore(Workspace.scratch(spark))
    lines_df = get_latest_export_lines(read_table(spark, data_dir, "export_lines"))
    root = f"{store.workspace.root}/exports"
    export_folders.write_export_folders(lines_df, root)
    configured_keys = export_folders.get_configured_keys(
        read_table(spark, data_dir, "definition_files")
    )
    export_folders.load_export_folders(store, root, configured_keys)
    return store.items().rows.selectExpr(
        *ITEM_ID_COLUMNS, "item", "input_file", "line_no AS line_position"
    )


def resume_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports incrementally, early files first, and return each file's run number and load counts."""
    store = ItemStore(Workspace.scratch(spark))
    lines_df = read_for_parsing(spark, data_dir, "export_lines")
    early_files_df = (
        read_table(spark, data_dir, "export_lines")
        .where(_LANDED_EARLY_FILTER)
        .select("input_file")
        .distinct()
    )
    for batch_df in (
        join_many_to_one(lines_df, sized(early_files_df), ["input_file"], "left_semi"),
        lines_df,
        lines_df,
    ):
        store.load_new_files(batch_df)
    item_counts_df = store.items().rows.groupBy("input_file").count()
    load_log_df = store.loaded_files().rows.join(item_counts_df, "input_file", "left")
    return load_log_df.selectExpr(
        "input_file",
        "run_no",
        "lines_read",
        "lines_valid",
        "coalesce(count, 0) AS items_kept",
    )


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the early files and then the rest into a store that never deletes keys, and return its items."""
    store = UpsertStore(Workspace.scratch(spark))
    lines_df = read_for_parsing(spark, data_dir, "export_lines")
    store.merge(lines_df.where(_LANDED_EARLY_FILTER))
    store.merge(lines_df.where(f"NOT {_LANDED_EARLY_FILTER}"))
    return store.items()


def load_numeric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order, loaded from an export with a numeric key."""
    workspace = Workspace.scratch(spark)
    orders_df = read_for_parsing(spark, data_dir, "orders")
    export_path = write_json_lines(orders_df, f"{workspace.root}/orders_export")
    with Change(workspace) as change:
        keyed_tables.load_keyed_table(
            change,
            export_path,
            "orders",
            "o_custkey",
            orders_df.schema,
            order=["o_orderdate", "o_orderkey"],
            numeric_keys=True,
        )
    return workspace.scan_table("orders" + keyed_tables.KEYED_SUFFIX).selectExpr(
        "o_custkey AS item_key",
        "o_orderkey",
        "o_orderstatus",
        "o_orderdate",
        "o_orderpriority",
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all export lines and return the resulting quarantine table."""
    quarantine = Quarantine(Workspace.scratch(spark))
    quarantine.keep(validate_lines(read_for_parsing(spark, data_dir, "export_lines")))
    return quarantine.lines()


def well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that are strict JSON and meet the minimum record length."""
    return filter_valid_json(
        read_for_parsing(spark, data_dir, "export_lines")
    ).accepted.select(*LINE_ID_COLUMNS, "line_text")


def loadable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item key of each export line, excluding lines without a valid key."""
    valid_df = filter_valid_json(
        read_for_parsing(spark, data_dir, "export_lines")
    ).accepted
    return filter_valid_key(valid_df, col("key_name")).accepted.select(
        *LINE_ID_COLUMNS, *ITEM_ID_COLUMNS
    )


def parse_decimal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numbers in each exported record as exact decimals, including those in arrays and objects."""
    lines_df = (
        read_table(spark, data_dir, "export_lines")
        .select(*LINE_ID_COLUMNS, "line_text")
        .distinct()
    )
    schema = """insight_value decimal(38,20), visit_count bigint, trend array<decimal(38,20)>,
        spread struct<high: decimal(38,20)>"""
    parsed_df = parse_json_decimal(lines_df, "line_text", schema)
    return parsed_df.selectExpr(
        *LINE_ID_COLUMNS,
        "insight_value",
        "visit_count",
        "trend",
        "spread.high AS spread_high",
    )


def fingerprint_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 checksum of each export file's lines."""
    checksums_df = fingerprint(
        read_table(spark, data_dir, "export_lines"),
        "input_file",
        "line_no",
        "line_text",
    )
    return checksums_df.withColumnRenamed("part_count", "line_count")
