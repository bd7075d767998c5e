"""DuckDB reference SQL for the expected results of `queries.lookups`."""

from insightmill.queries.shared_sql import LINES_CTES, REQUESTS_CTES, VISITS_CTE

FILTER_BY_KEY = "SELECT * FROM site_visits WHERE product = 'builder''s kit'"

FIRST_GUEST_VISIT = (
    "SELECT * FROM site_visits WHERE account_ref = 'guest' ORDER BY visit_id LIMIT 1"
)

# Only the columns whose string representation is the same in every engine.
PLAIN_COLUMNS_AS_TEXT = """
SELECT CAST(COLUMNS(* EXCLUDE (score, tags, device, visited_at, received_at)) AS varchar) FROM site_visits"""

PROJECT_API_TYPES = """
SELECT visit_id, account_ref, site_code, channel, product, CAST(amount AS double) AS amount,
    CAST(page_count AS bigint) AS page_count, CAST(dwell_ms AS bigint) AS dwell_ms, bytes_sent,
    CAST(score AS double) AS score, is_mobile, tags, note
FROM site_visits WHERE account_ref IS NOT NULL"""

SERVE_KEYED_LOOKUPS = f"""WITH {LINES_CTES}, {REQUESTS_CTES}
SELECT request_id, lookup_value,
    CASE WHEN target IS NULL OR lookup_value IS NULL THEN 'bad_request'
         WHEN target NOT IN (SELECT insight_name FROM exports) THEN 'unknown_insight'
         WHEN item IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    item
FROM requests LEFT JOIN store ON insight_name = target AND item_key = lookup_value"""

SERVE_TABLE_LOOKUPS = f"""WITH {REQUESTS_CTES}, {VISITS_CTE}, firsts AS (
    SELECT 'site_visits' AS target, key_name, lookup_value, min(visit_id) AS visit_id
    FROM (UNPIVOT visits ON account_ref, site_code, channel, product INTO NAME key_name VALUE lookup_value)
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN target IS NULL THEN '400'
         WHEN target <> 'site_visits' OR lookup_value IS NULL
             OR key_name NOT IN ('account_ref', 'site_code', 'channel', 'product') THEN '500'
         WHEN visits.visit_id IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    CAST(visits.visit_id AS varchar) AS visit_id, account_ref, site_code, product,
    CAST(amount AS varchar) AS amount, CAST(is_mobile AS varchar) AS is_mobile
FROM requests LEFT JOIN firsts USING (target, key_name, lookup_value) LEFT JOIN visits USING (visit_id)"""

LOOK_UP_ORDERS = """
SELECT l_orderkey AS order_key, l_partkey AS part_key, o_custkey AS customer_key, o_orderstatus AS order_status
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey"""

LOOKUPS_AS_OF = f"""WITH {LINES_CTES}, {REQUESTS_CTES}, dated AS (
    SELECT request_id, target AS insight_name, lookup_value AS item_key,
        (SELECT max(exported_at) FROM exports WHERE exports.insight_name = target AND exported_at <= requested_at)
            AS exported_at
    FROM requests WHERE lookup_value IS NOT NULL AND target IN (SELECT insight_name FROM exports)
)
SELECT request_id, insight_name, item_key AS lookup_value, exported_at, item
FROM dated LEFT JOIN items USING (insight_name, exported_at, item_key)"""

TOP_MISSED_KEYS = f"""WITH {LINES_CTES}, {REQUESTS_CTES}
SELECT target AS insight_name,
    CAST(row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, lookup_value) AS int) AS place,
    lookup_value, count(*) AS misses
FROM requests ANTI JOIN store ON store.insight_name = target AND item_key = lookup_value
WHERE lookup_value IS NOT NULL AND target IN (SELECT insight_name FROM exports)
GROUP BY target, lookup_value QUALIFY place <= 10"""

KEYED_STORE_USAGE = """WITH cost AS (
    SELECT insight_name, count(DISTINCT exported_at) AS exports, count(DISTINCT (input_file, line_no)) AS lines_exported
    FROM export_lines GROUP BY ALL
)
SELECT insight_name, exports, lines_exported, count(DISTINCT request_id) AS requests,
    max(requested_at) AS last_requested_at, lines_exported / nullif(requests, 0) AS lines_per_request
FROM cost LEFT JOIN lookup_requests ON method_name = 'get_' || insight_name
GROUP BY insight_name, exports, lines_exported"""

# Exact baselines used to validate the estimates and the forecast.
EXACT_KEY_TRAFFIC = f"""WITH {REQUESTS_CTES}
SELECT method_name, lookup_value, count(*) AS deliveries FROM deliveries
WHERE method_name IS NOT NULL AND lookup_value IS NOT NULL GROUP BY ALL"""

EXACT_KEY_PRESENCE = f"""WITH {LINES_CTES}, {REQUESTS_CTES}
SELECT DISTINCT target, lookup_value, item IS NOT NULL AS present
FROM requests LEFT JOIN store ON insight_name = target AND item_key = lookup_value
WHERE target IS NOT NULL AND lookup_value IS NOT NULL"""

DAILY_DEMAND = """
SELECT method_name, CAST(requested_at AS date) AS day, count(DISTINCT request_id) AS demand
FROM lookup_requests WHERE method_name IS NOT NULL GROUP BY ALL"""
