"""Queries that build, refresh and publish individual insights."""

import json
from contextlib import suppress
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from insightmill.plans.build import BuildError, Definition, build_insight, run_workflow
from insightmill.plans.changed_days import refresh_days
from insightmill.plans.keyed_tables import KEYED_SUFFIX, VIEW_SUFFIX
from insightmill.plans.refresh import Refresh
from insightmill.sources import files
from insightmill.sources.datasets import read_table, create_scratch_workspace
from insightmill.sources.workspace import Workspace

REVENUE_BY_NATION = {
    "config.json": json.dumps(
        {
            "version": "1",
            "run_code": "RUN",
            "frequency": "daily",
            "insight_key": "nation",
        }
    ),
    "revenue_by_nation.ddl": "nation string, order_count bigint, revenue decimal(18,2)",
    # Pre-aggregate on each join key so that a large customer or nation cannot skew the joins.
    "revenue_by_nation.hql": """
        WITH by_customer AS (
            SELECT o_custkey, count(*) AS orders, sum(try_cast(o_totalprice AS decimal(18,2))) AS revenue
            FROM orders GROUP BY o_custkey
        ), by_nation AS (
            SELECT c_nationkey, sum(orders) AS orders, sum(revenue) AS revenue
            FROM by_customer JOIN customer ON o_custkey = c_custkey GROUP BY c_nationkey
        )
        SELECT n_name, sum(orders), sum(revenue)
        FROM by_nation JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name""",
}

ACCOUNT_TOTALS = Definition(
    "account_totals",
    """SELECT account_ref, count(*), sum(amount), count(DISTINCT site_code), max(visited_at)
       FROM (SELECT DISTINCT visit_id, account_ref, amount, site_code, visited_at FROM site_visits)
       GROUP BY account_ref""",
    "account_ref string, visits bigint, revenue decimal(28,2), sites bigint, last_visit timestamp_ntz",
    keyed=True,
    key="account_ref",
)

ORDERS_BY_MONTH = """
    WITH by_customer AS (
        SELECT o_custkey, trunc(CAST(o_orderdate AS date), 'month') AS order_month,
               o_orderpriority AS priority, count(*) AS orders
        FROM orders WHERE o_orderdate >= :first_day AND o_orderdate < :end_day GROUP BY ALL
    )
    SELECT order_month, priority, sum(orders) AS order_count, count(*) AS customers
    FROM by_customer JOIN customer ON o_custkey = c_custkey
    WHERE c_mktsegment = :segment GROUP BY ALL"""


def materialize_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue by nation from a definition folder, run its scheduled refresh and return the table."""
    workspace = create_scratch_workspace(
        spark, data_dir, "orders", "customer", "nation"
    )
    definitions_dir = f"{workspace.root}/definitions"
    for file_name, content in REVENUE_BY_NATION.items():
        files.write_new(
            spark, f"{definitions_dir}/revenue_by_nation/{file_name}", content.encode()
        )
    refresh = Refresh(workspace, definitions_dir)
    refresh.with_dependencies("revenue_by_nation")
    refresh.due(["daily"])
    return workspace.scan_table("revenue_by_nation")


def refresh_keyed_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build, export and load workflow for account totals and return the keyed table."""
    workspace = create_scratch_workspace(spark, data_dir, "site_visits")
    run_workflow(workspace, ACCOUNT_TOTALS)
    return workspace.scan_table(ACCOUNT_TOTALS.name + KEYED_SUFFIX)


def refresh_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an insight with a new query and schema and return its saved view."""
    workspace = create_scratch_workspace(spark, data_dir, "lineitem")
    ddl_by_query = {
        "SELECT l_partkey, count(*) FROM lineitem GROUP BY ALL": "part_key bigint, line_count bigint",
        "SELECT l_suppkey, l_returnflag, count(*), CAST(max(l_shipdate) AS date) FROM lineitem GROUP BY ALL": (
            "supplier_key bigint, return_flag string, line_count bigint, last_ship_day date"
        ),
    }
    for query, ddl in ddl_by_query.items():
        build_insight(workspace, Definition("shipments", query, ddl))
    workspace.discard_leftovers("shipments")
    return workspace.scan_table("shipments" + VIEW_SUFFIX)


def refresh_failure_keeps_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check failure recovery by returning an insight's rows after three refreshes that fail at different stages."""
    workspace = create_scratch_workspace(spark, data_dir, "orders")

    def refresh(last_column: str) -> None:
        query = (
            f"SELECT o_custkey, count(*){last_column} FROM orders GROUP BY o_custkey"
        )
        ddl = "customer_key bigint, order_count bigint, last_order_key bigint"
        build_insight(workspace, Definition("customer_orders", query, ddl))

    refresh(", max(o_orderkey)")
    failure_count = 0
    for invalid_column in (
        ", max(o_missing)",
        "",
        ", CAST(raise_error('recovery drill') AS bigint)",
    ):
        try:
            refresh(invalid_column)
        except BuildError:
            failure_count += 1
    return workspace.scan_table("customer_orders").withColumn(
        "failed_refreshes", lit(failure_count)
    )


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily site totals; only days with late-arriving visits are recomputed (`rebuilt`)."""
    workspace = Workspace.scratch(spark)
    visits = read_table(spark, data_dir, "site_visits")

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        revenue = F.sum("amount").cast("decimal(28,2)").alias("revenue")
        return (
            df.distinct()
            .groupBy("visit_day", "site_code")
            .agg(count("*").alias("visits"), revenue)
        )

    def refresh(received_visits: DataFrame) -> list[date]:
        source = received_visits.selectExpr(
            "CAST(visited_at AS date) AS visit_day", "visit_id", "site_code", "amount"
        )
        return refresh_days(
            workspace, "daily_sites", source, "visit_day", aggregate_daily_totals
        )

    refresh(visits.where("received_at < TIMESTAMP_NTZ '2025-03-24'"))
    is_rebuilt = col("visit_day").isin(refresh(visits)).alias("rebuilt")
    return workspace.scan_table("daily_sites").select(
        "visit_day", "site_code", "visits", "revenue", is_rebuilt
    )


def stored_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line items to an ORC table in the workspace and read back every row and column."""
    workspace = Workspace.scratch(spark)
    workspace.replace_table("line_items", read_table(spark, data_dir, "lineitem"))
    return workspace.scan_table("line_items")


def run_parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a market segment's orders by month and priority using a parameterized query."""
    params = {
        "segment": "BUILDING",
        "first_day": date(1996, 1, 1),
        "end_day": date(2000, 1, 1),
    }
    return create_scratch_workspace(spark, data_dir, "orders", "customer").run_sql(
        ORDERS_BY_MONTH, params
    )


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a ledger by column position and return it; two appends with mismatched schemas add no rows."""
    workspace = create_scratch_workspace(spark, data_dir, "site_visits")
    workspace.create_table(
        "ledger",
        "entry_id string, site string, channel string, amount decimal(14,1), pages bigint",
    )

    def append(columns: str, condition: str = "true") -> None:
        workspace.insert_select(
            "ledger", f"SELECT {columns} FROM site_visits WHERE {condition}"
        )

    append("visit_id, site_code, channel, amount, page_count", "amount IS NOT NULL")
    append(
        "visit_id, site_code AS channel, channel AS site, amount, page_count",
        "amount < 0",
    )
    for mismatched_columns in (
        "visit_id, site_code",
        "visit_id, site_code, channel, amount, product",
    ):
        with suppress(AnalysisException):
            append(mismatched_columns)
    return workspace.scan_table("ledger")


def publish_saved_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and then replace a view, refresh its underlying insight and return the view's rows."""
    workspace = create_scratch_workspace(spark, data_dir, "site_visits")

    def refresh(condition: str) -> None:
        query = f"""
            SELECT product, count(*), count(amount)
            FROM (SELECT DISTINCT visit_id, product, amount FROM site_visits WHERE {condition})
            GROUP BY product"""
        workspace.refresh_table(
            "product_visits", "product string, visits bigint, purchases bigint", query
        )

    refresh("received_at < TIMESTAMP_NTZ '2025-03-17'")
    workspace.publish_view("best_products", "SELECT * FROM product_visits")
    workspace.publish_view(
        "best_products",
        "SELECT * FROM product_visits WHERE product IS NOT NULL AND purchases >= 1",
    )
    refresh("true")
    return workspace.scan_table("best_products")
