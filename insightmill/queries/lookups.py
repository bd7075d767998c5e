"""Queries that serve lookups and analyze request traffic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from insightmill.operators import conversions
from insightmill.operators.keyed import get_first_match
from insightmill.plans import lookups
from insightmill.plans.item_store import ItemStore
from insightmill.reports import forecast, traffic
from insightmill.sources.datasets import (
    read_for_parsing,
    read_table,
    create_scratch_workspace,
)
from insightmill.sources.layouts import Layout, bloom_filter_options
from insightmill.sources.workspace import Workspace


def filter_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits for one product from a stored table resolved by API method name."""
    workspace = Workspace.scratch(spark)
    workspace.replace_table("site_visits", read_table(spark, data_dir, "site_visits"))
    return lookups.find_rows(workspace, "get_site_visits", "product", "builder's kit")


def stringify_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all visit columns to strings, as served to clients of tables without a keyed store."""
    return conversions.stringify_rows(read_table(spark, data_dir, "site_visits"))


def project_api_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that have an account, cast to the lookup API types."""
    visits_df = read_table(spark, data_dir, "site_visits").drop(
        "device", "visited_at", "received_at"
    )
    return conversions.project_api_types(visits_df, "account_ref")


def first_guest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first visit, by `visit_id`, for the shared 'guest' account."""
    return get_first_match(
        read_table(spark, data_dir, "site_visits"), "account_ref", "guest", "visit_id"
    )


def serve_keyed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every lookup request from the keyed stores."""
    requests_df, lines_df = _read_requests_and_lines(spark, data_dir)
    store = ItemStore(Workspace.scratch(spark))
    store.load_items(lines_df)
    return lookups.lookup_from_store(store, requests_df)


def serve_table_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every lookup request directly from the visits table, which has no keyed store."""
    resolver = lookups.TableResolver(
        create_scratch_workspace(spark, data_dir, "site_visits"),
        "site_visits",
        lookup_columns=("account_ref", "site_code", "channel", "product"),
        order=("visit_id",),
        columns=(
            "visit_id",
            "account_ref",
            "site_code",
            "product",
            "amount",
            "is_mobile",
        ),
    )
    return resolver.answer_all(read_table(spark, data_dir, "lookup_requests"))


def look_up_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line item with its order's customer and status from a table bucketed by an integer key."""
    workspace = Workspace.scratch(spark)
    bucket_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = (
        "o_orderkey AS order_key",
        "o_custkey AS customer_key",
        "o_orderstatus AS order_status",
    )
    layout = Layout(
        options=bloom_filter_options("order_key"),
        key=["order_key"],
        bucket_by="order_key",
        buckets=bucket_count,
    )
    workspace.replace_table(
        "orders_by_key",
        read_table(spark, data_dir, "orders").selectExpr(*order_exprs),
        layout,
    )
    line_items_df = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS order_key", "l_partkey AS part_key"
    )
    return lookups.join_table_rows(workspace, "orders_by_key", line_items_df)


def lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup for each request against the export that was current at request time."""
    return traffic.answer_requests_as_of(*_read_requests_and_lines(spark, data_dir))


def top_missed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested missing keys for each insight."""
    return traffic.find_top_missed_keys(*_read_requests_and_lines(spark, data_dir))


def keyed_store_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyed insight's load cost with its lookup volume."""
    return traffic.summarize_store_usage(
        *(
            read_table(spark, data_dir, name)
            for name in ("lookup_requests", "export_lines")
        )
    )


def approx_hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that account for at least 0.2% of all lookups."""
    return traffic.find_hot_keys(read_table(spark, data_dir, "lookup_requests"))


def approx_key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested key might be in the store, using only a Bloom filter."""
    requests_df, lines_df = _read_requests_and_lines(spark, data_dir)
    workspace = Workspace.scratch(spark)
    traffic.store_key_bloom_filter(workspace, "key_summary", lines_df)
    return traffic.screen_requests(workspace, "key_summary", requests_df)


def forecast_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily lookups per API method for the week starting 24 March 2025."""
    return forecast.forecast_demand(
        read_table(spark, data_dir, "lookup_requests"), date(2025, 3, 24)
    )


def _read_requests_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lookup_requests"), read_for_parsing(
        spark, data_dir, "export_lines"
    )
