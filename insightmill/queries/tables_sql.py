"""DuckDB reference SQL for the expected results of `queries.tables`."""

from insightmill.queries.shared_sql import VISITS_CTE, is_not_blank

MATERIALIZE_INSIGHT = """
SELECT n_name AS nation, count(*) AS order_count,
    CAST(sum(TRY_CAST(CAST(o_totalprice AS varchar) AS decimal(18,2))) AS decimal(18,2)) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name"""

REFRESH_KEYED_INSIGHT = f"""WITH {VISITS_CTE}
SELECT account_ref, count(*) AS visits, CAST(sum(amount) AS decimal(28,2)) AS revenue,
    count(DISTINCT site_code) AS sites, max(visited_at) AS last_visit
FROM visits WHERE {is_not_blank("account_ref")} GROUP BY account_ref"""

REFRESH_WITH_NEW_SCHEMA = """
SELECT l_suppkey AS supplier_key, l_returnflag AS return_flag, count(*) AS line_count,
    CAST(max(l_shipdate) AS date) AS last_ship_day
FROM lineitem GROUP BY ALL"""

REFRESH_FAILURE_KEEPS_ROWS = """
SELECT o_custkey AS customer_key, count(*) AS order_count, max(o_orderkey) AS last_order_key, 3 AS failed_refreshes
FROM orders GROUP BY o_custkey"""

REFRESH_CHANGED_DAYS = f"""WITH {VISITS_CTE}
SELECT CAST(visited_at AS date) AS visit_day, site_code, count(*) AS visits,
    CAST(sum(amount) AS decimal(28,2)) AS revenue,
    max(max(received_at)) OVER (PARTITION BY visit_day) >= TIMESTAMP '2025-03-24' AS rebuilt
FROM visits WHERE visited_at IS NOT NULL GROUP BY visit_day, site_code"""

STORED_LINE_ITEMS = "SELECT * FROM lineitem"

RUN_PARAMETERIZED_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS date) AS order_month, o_orderpriority AS priority,
    count(*) AS order_count, count(DISTINCT o_custkey) AS customers
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '2000-01-01'
GROUP BY ALL"""

APPEND_BY_POSITION = """
SELECT CAST(visit_id AS varchar) AS entry_id, site_code AS site, channel,
    CAST(amount AS decimal(14,1)) AS amount, CAST(page_count AS bigint) AS pages
FROM (SELECT * FROM site_visits WHERE amount IS NOT NULL UNION ALL SELECT * FROM site_visits WHERE amount < 0)"""

PUBLISH_SAVED_VIEW = """
SELECT product, count(DISTINCT visit_id) AS visits, count(DISTINCT visit_id) FILTER (amount IS NOT NULL) AS purchases
FROM site_visits WHERE product IS NOT NULL GROUP BY product HAVING purchases >= 1"""
