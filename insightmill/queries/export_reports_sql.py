"""DuckDB reference SQL for the queries in `queries.export_reports`."""

from insightmill.queries.shared_sql import (
    DECLARED_COLUMNS_CTES,
    LINES_CTES,
    json_pointer,
)

DIFF_LATEST_EXPORTS = f"""WITH {LINES_CTES}
SELECT insight_name, item_key,
    CASE WHEN older.item IS NULL THEN 'added' WHEN newer.item IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    md5(older.item) AS old_csum, md5(newer.item) AS new_csum
FROM (SELECT * FROM items WHERE age = 2) older FULL JOIN store newer USING (insight_name, item_key)
WHERE older.item IS DISTINCT FROM newer.item"""

ITEM_HISTORY = f"""WITH {LINES_CTES}, runs AS (
    SELECT insight_name, item_key, item, min(exported_at) AS valid_from, min(age) - 1 AS ended_at_age
    FROM (SELECT *, age - row_number() OVER (PARTITION BY insight_name, item_key, item ORDER BY age) AS run FROM items)
    GROUP BY insight_name, item_key, item, run
)
SELECT runs.insight_name, item_key, valid_from, exported_at AS valid_to, item
FROM runs LEFT JOIN exports ON exports.insight_name = runs.insight_name AND age = ended_at_age"""

RECONCILE_LOADS = f"""WITH {LINES_CTES}
SELECT insight_name, exported_at, count(*) AS rows_delivered,
    count(*) - count(DISTINCT (input_file, line_no)) AS repeated_rows,
    count(DISTINCT (input_file, line_no)) FILTER (item_key IS NULL) AS rejected_lines,
    count(DISTINCT (input_file, line_no)) FILTER (item_key IS NOT NULL) - count(DISTINCT item_key) AS overwritten_lines,
    count(DISTINCT item_key) AS items
FROM delivered GROUP BY ALL"""

CONFLICTING_KEYS = f"""WITH {LINES_CTES}
SELECT insight_name, exported_at, item_key, count(*) AS line_count, count(DISTINCT line_text) AS variants,
    count(DISTINCT input_file) AS file_count, last(line_text ORDER BY input_file, line_no) AS kept_item
FROM lines WHERE item_key IS NOT NULL GROUP BY insight_name, exported_at, item_key HAVING variants > 1"""

PROFILE_ITEM_MEMBERS = f"""WITH {LINES_CTES}, found AS (
    SELECT *, unnest(json_keys(record)) AS member_name
    FROM (SELECT *, count(*) OVER (PARTITION BY insight_name) AS objects FROM lines WHERE record IS NOT NULL)
), typed AS (SELECT *, json_type(record, {json_pointer("member_name")}) AS kind FROM found)
SELECT insight_name, member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
         ELSE 'number' END AS json_type,
    count(*) AS line_count, count(*) / max(objects) AS share,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM typed GROUP BY ALL"""

EXPORT_SCHEMA_DRIFT = f"""WITH {LINES_CTES}, {DECLARED_COLUMNS_CTES}, held AS (
    SELECT insight_name, column_name, count(*) AS records
    FROM (SELECT insight_name, unnest(list_distinct([lower(name) FOR name IN json_keys(record)])) AS column_name
          FROM lines JOIN exports USING (insight_name, exported_at) WHERE age = 1)
    GROUP BY ALL
), listed AS (SELECT DISTINCT insight_name, column_name, true AS is_declared FROM declared)
SELECT insight_name, column_name, if(is_declared, 'never_exported', 'undeclared') AS finding,
    coalesce(records, 0) AS record_count
FROM held FULL JOIN listed USING (insight_name, column_name)
WHERE (records IS NULL OR is_declared IS NULL)
    AND insight_name IN (SELECT insight_name FROM exports INTERSECT SELECT insight_name FROM column_lists)"""

# Exact values for validating the approximate results.
EXACT_KEY_COUNTS = f"""WITH {LINES_CTES}
SELECT insight_name, exported_at, count(DISTINCT item_key) AS key_count
FROM lines GROUP BY GROUPING SETS ((insight_name, exported_at), (insight_name))"""

SORTED_ITEM_SIZES = "SELECT insight_name, list_sort(list(strlen(line_text))) AS sizes FROM export_lines GROUP BY ALL"
