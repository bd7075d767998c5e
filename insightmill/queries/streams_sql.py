"""DuckDB reference SQL for the expected final results of `queries.streams`, written as batch queries."""

from insightmill.queries.releases_sql import build_released_insight_ctes
from insightmill.queries.shared_sql import (
    CURRENT_FILES_CTES,
    DEFINITIONS_CTES,
    LINES_CTES,
    REQUESTS_CTES,
    VISITS_CTE,
    folders,
    is_not_blank,
)

STREAM_KEYED_LOAD = (
    f"WITH {LINES_CTES} SELECT insight_name, item_key, exported_at, item FROM store"
)

STREAM_DEFINITION_CHANGES = f"""WITH {DEFINITIONS_CTES}, {CURRENT_FILES_CTES}, {folders("latest", "current_files")}
SELECT insight_name, latest.insight_version, latest.csum,
    CASE WHEN active.csum IS NULL THEN 'new'
         WHEN active.csum = latest.csum THEN 'same' ELSE 'changed' END AS change_kind
FROM latest LEFT JOIN active USING (insight_name) WHERE latest.verdict = 'active'"""

STREAM_STATUS_TABLE = """WITH RECURSIVE writes AS (
    SELECT *, row_number() OVER (PARTITION BY insight ORDER BY written_at, write_id) AS step
    FROM (SELECT DISTINCT * FROM status_writes)
    WHERE write_kind IN ('changed', 'processed', 'regenerate', 'deleted', 'triggered')
), states(insight, step, present, status) AS (
    SELECT insight, 0, true, status FROM insight_status FULL JOIN (SELECT DISTINCT insight FROM writes) USING (insight)
    UNION ALL
    SELECT writes.insight, writes.step, write_kind <> 'deleted',
        CASE write_kind
            WHEN 'changed' THEN 'PENDING,' || coalesce(status, ' ')
            WHEN 'processed' THEN replace(coalesce(status, ' '), 'PROCESSING,', '')
            WHEN 'regenerate' THEN 'PENDING,'
            WHEN 'triggered' THEN concat('PROCESSING,', nullif(replace(status, 'PENDING,', ''), '') || ',', workflow_id)
        END
    FROM states JOIN writes ON writes.insight = states.insight AND writes.step = states.step + 1
)
SELECT insight, status FROM states QUALIFY step = max(step) OVER (PARTITION BY insight) AND present"""

STREAM_STUCK_RUNS = """WITH runs AS (
    SELECT DISTINCT write_id, insight, workflow_id, written_at AS triggered_at,
        (SELECT min(done.written_at) FROM status_writes done
         WHERE done.insight = run.insight AND done.write_kind = 'processed'
             AND done.written_at BETWEEN run.written_at AND run.written_at + INTERVAL 24 HOUR) AS processed_at
    FROM status_writes run WHERE write_kind = 'triggered'
)
SELECT *, CASE WHEN processed_at IS NOT NULL THEN 'done'
               WHEN (SELECT max(written_at) FROM status_writes) > triggered_at + INTERVAL 24 HOUR THEN 'stuck'
               ELSE 'open' END AS run_state
FROM runs"""

STREAM_LOOKUP_ANSWERS = f"""WITH {LINES_CTES}, {REQUESTS_CTES}
SELECT request_id, method_name, lookup_value, item
FROM requests LEFT JOIN store ON insight_name = target AND item_key = lookup_value"""

SERVE_DURING_LOADS = f"""WITH {LINES_CTES}, {REQUESTS_CTES}, weeks(round_no, ends) AS (
    VALUES (1, DATE '2025-03-10'), (2, DATE '2025-03-17'), (3, DATE '2025-03-24'), (4, DATE 'infinity')
), loaded AS (
    SELECT * FROM delivered JOIN weeks ON landed_at < ends
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY round_no, insight_name)
), stores AS (SELECT DISTINCT round_no, insight_name AS target, exported_at FROM loaded), served AS (
    SELECT round_no, insight_name AS target, item_key AS lookup_value, line_text AS item FROM loaded
    QUALIFY row_number() OVER (PARTITION BY round_no, insight_name, item_key ORDER BY input_file DESC, line_no DESC) = 1
), asked AS (SELECT *, (SELECT min(round_no) FROM weeks WHERE received_at < ends) AS round_no FROM requests)
SELECT request_id, round_no, exported_at, item
FROM asked LEFT JOIN stores USING (round_no, target) LEFT JOIN served USING (round_no, target, lookup_value)"""

SERVE_INSIGHT_LIFECYCLE = f"""WITH {build_released_insight_ctes("", "true")},
{build_released_insight_ctes("early_", "received_at < TIMESTAMP '2025-03-17'")}, {REQUESTS_CTES},
stores(target, insight_key, round_no) AS (
    SELECT 'site_summary', 'site_code', unnest([1, 2, 3])
    UNION ALL SELECT 'account_profile', 'account_ref', unnest([1, 2])
), items(target, round_no, lookup_value, visits, revenue) AS (
    SELECT 'site_summary', 1, site_code, visits, revenue FROM early_sites
    UNION ALL SELECT 'site_summary', unnest([2, 3]), site_code, visits, revenue FROM sites
    UNION ALL SELECT 'account_profile', 1, account_ref, visits, revenue FROM early_accounts
    UNION ALL SELECT 'account_profile', 2, account_ref, visits, revenue FROM accounts
), asked AS (
    SELECT *, 1 + (received_at >= '2025-03-17')::int + (received_at >= '2025-03-24')::int AS round_no FROM requests
)
SELECT request_id, round_no,
    CASE WHEN target IS NULL OR lookup_value IS NULL THEN 'bad_request'
         WHEN insight_key IS NULL THEN 'unknown_insight'
         WHEN key_name <> insight_key THEN 'wrong_key'
         WHEN found.visits IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    if(outcome = 'hit', found.visits, NULL) AS visits,
    if(outcome = 'hit', found.revenue, NULL)::decimal(28,2) AS revenue
FROM asked LEFT JOIN stores USING (target, round_no)
LEFT JOIN (FROM items WHERE {is_not_blank("lookup_value")}) AS found USING (target, round_no, lookup_value)"""

STREAM_LOOKUP_TRAFFIC = f"""WITH {REQUESTS_CTES}
SELECT date_trunc('hour', requested_at) AS hour_start, method_name, count(*) AS requests,
    count(*) FILTER (target IS NULL OR lookup_value IS NULL) AS malformed
FROM requests WHERE received_at <= requested_at + INTERVAL 24 HOUR GROUP BY ALL"""

STREAM_INSIGHT_REFRESH = f"""WITH {VISITS_CTE}
SELECT date_trunc('hour', visited_at) AS hour_start, site_code, count(*) AS visits,
    count(*) FILTER (amount > 0) AS purchases, CAST(sum(amount) AS decimal(28,2)) AS revenue
FROM visits WHERE visited_at IS NOT NULL GROUP BY ALL"""
