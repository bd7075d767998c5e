"""DuckDB reference SQL for the queries in `queries.exports`."""

from insightmill.queries.shared_sql import (
    DEFINITIONS_CTES,
    LINES_CTES,
    build_loaded_items_cte,
    json_pointer,
    is_strict_json,
    string_member,
)

PLAN_EXPORT_BUCKETS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) // 50000 + 1 AS bucket_count FROM {name}"
    for name in ("site_visits", "lookup_requests", "export_lines", "orders", "lineitem")
)

EXPORT_QUERY_RESULTS = """
SELECT 'purchases/' || unnest(['2025-03-31/09', '2025-03-31/09', '2025-04-01/00']) AS folder,
    visit_id, product, amount, tags, note
FROM site_visits WHERE amount IS NOT NULL"""

EXPORTED_NOTICES = "SELECT * FROM run_notices"

_LATEST_EXPORT_ROWS = """
SELECT DISTINCT * FROM export_lines QUALIFY exported_at = max(exported_at) OVER (PARTITION BY insight_name)"""

LOAD_KEYED_TABLES = f"WITH {build_loaded_items_cte('loaded', _LATEST_EXPORT_ROWS)} SELECT insight_name, item_key, item FROM loaded"

LOAD_EXPORT_FOLDERS = f"""WITH {DEFINITIONS_CTES}, newest AS ({_LATEST_EXPORT_ROWS}), keyed AS (
    SELECT newest.* REPLACE ({string_member("config", "'insight_key'")} AS key_name)
    FROM newest JOIN configs USING (insight_name) WHERE {string_member("config", "'storage'")} = 'dynamo'
), {build_loaded_items_cte("loaded", "FROM keyed")}
SELECT insight_name, item_key, item, input_file, line_position FROM loaded"""

RESUME_KEYED_LOAD = f"""WITH {LINES_CTES}
SELECT input_file, if(min(landed_at) < TIMESTAMP '2025-03-17', 1, 2) AS run_no, count(DISTINCT line_no) AS lines_read,
    count(DISTINCT line_no) FILTER (item_key IS NOT NULL) AS lines_valid,
    (SELECT count(*) FROM store WHERE store.input_file = delivered.input_file) AS items_kept
FROM delivered GROUP BY input_file"""

MERGE_EXPORTS = f"""WITH {LINES_CTES}
SELECT insight_name, item_key, arg_max(item, exported_at) AS item, max(items.exported_at) AS exported_at,
    min(items.exported_at) AS first_exported_at
FROM items GROUP BY insight_name, item_key"""

LOAD_NUMERIC_KEYS = """
SELECT CAST(o_custkey AS varchar) AS item_key, o_orderkey, o_orderstatus, o_orderdate, o_orderpriority
FROM orders WHERE o_custkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) = 1"""

QUARANTINE_BAD_LINES = f"""WITH {LINES_CTES}
SELECT input_file, line_no, insight_name, line_text,
    CASE WHEN length(line_text) < 5 THEN 'short_line'
         WHEN NOT {is_strict_json("line_text")} THEN 'bad_json'
         WHEN coalesce(json_type(record, {json_pointer("key_name")}), 'NULL') = 'NULL' THEN 'missing_key'
         WHEN key_text IS NULL THEN 'non_string_key'
         ELSE 'blank_key' END AS reason
FROM lines WHERE item_key IS NULL"""

WELL_FORMED_LINES = f"""
SELECT input_file, line_no, line_text FROM export_lines WHERE length(line_text) >= 5 AND {is_strict_json("line_text")}"""

LOADABLE_KEYS = f"""WITH {LINES_CTES}
SELECT input_file, line_no, insight_name, item_key FROM delivered WHERE item_key IS NOT NULL"""

FINGERPRINT_EXPORT_FILES = """
SELECT input_file, count(*) AS line_count, CAST(sum(strlen(line_text)) AS bigint) AS byte_count,
    md5(string_agg(line_text, '' ORDER BY line_no)) AS csum
FROM (SELECT DISTINCT input_file, line_no, line_text FROM export_lines) GROUP BY input_file"""
