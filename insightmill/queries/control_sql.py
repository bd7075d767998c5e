"""DuckDB reference SQL for the queries in `queries.control`."""

from insightmill.queries.shared_sql import (
    CURRENT_FILES_CTES,
    DEFINITIONS_CTES,
    LINES_CTES,
    PENDING,
    string_member,
)

INIT_CONTROL_TABLES = """WITH stored(table_name, names, row_count) AS (
    SELECT 'csum_current', ['insight_name', 'version', 'csum'], 0
    UNION ALL SELECT 'csum_vault', ['insight_name', 'version', 'csum'], count(*) FROM fingerprint_vault
    UNION ALL SELECT 'runnable_insights', ['insight_name'], 0
    UNION ALL SELECT 'status', ['insight', 'status'], count(*) FROM insight_status
)
SELECT table_name, CAST(place AS int) AS column_no, column_name, 'string' AS column_type, row_count
FROM stored, unnest(names) WITH ORDINALITY AS listed(column_name, place)"""

_CHANGED_CTES = f"""{DEFINITIONS_CTES}, changed AS (
    SELECT insight_name, insight_version, csum, 'PENDING,' || coalesce(status, ' ') AS status
    FROM active ANTI JOIN fingerprint_vault USING (insight_name, insight_version, csum)
    LEFT JOIN insight_status ON insight = insight_name
)"""

DETECT_CHANGED_INSIGHTS = f"WITH {_CHANGED_CTES} SELECT * FROM changed"

PLAN_EXECUTION_LIST = f"""WITH {_CHANGED_CTES}, {PENDING}, seeds AS (
    SELECT insight_name, 'changed' AS reason, status FROM changed
    UNION ALL SELECT insight, 'pending', status FROM pending WHERE insight NOT IN (SELECT insight_name FROM changed)
)
SELECT * FROM seeds
UNION
SELECT dependency, 'regenerate', 'PENDING,' FROM seeds JOIN configs USING (insight_name) JOIN edges USING (insight_name)
WHERE regenerate_all AND dependency NOT IN (SELECT insight_name FROM seeds)"""

# Covers every dispatch field except the new workflow ID, whose exact value is unspecified.
DISPATCH_DECISIONS = f"""WITH {DEFINITIONS_CTES}, {PENDING}, decided AS (
    SELECT insight, if(lower({string_member("config", "'type'")}) = 'emr', 'emr', 'athena') AS engine,
        [token FOR token IN string_split(status, ',')
         IF length(token) > 1 AND NOT regexp_matches(token, 'PENDING|PROCESSING')] AS retired_ids,
        if(len(retired_ids) > 0, '', replace(status, 'PENDING,', '')) AS remainder
    FROM pending JOIN configs ON insight = insight_name
)
SELECT insight, engine, retired_ids, 'PROCESSING,' || if(remainder = '', '', remainder || ',') AS status_prefix
FROM decided"""

PROMOTE_FINGERPRINT_SNAPSHOT = (
    f"WITH {DEFINITIONS_CTES} SELECT insight_name, insight_version, csum FROM active"
)

UNCHANGED_INSIGHTS = f"""WITH {DEFINITIONS_CTES}
SELECT insight_name, insight_version, csum, count(*) AS vault_rows
FROM active JOIN fingerprint_vault USING (insight_name, insight_version, csum) GROUP BY ALL"""

OUTDATED_FINGERPRINTS = f"""WITH {DEFINITIONS_CTES}
SELECT * FROM fingerprint_vault WHERE insight_name IS NOT NULL AND insight_name NOT IN (
    SELECT insight_name FROM active JOIN fingerprint_vault USING (insight_name, insight_version, csum))"""

PENDING_INSIGHTS = f"WITH {PENDING} SELECT insight FROM pending"

EXPAND_REGENERATE_REFERENCES = f"""WITH {DEFINITIONS_CTES}, {PENDING}
SELECT insight, dependency
FROM pending JOIN configs ON insight = insight_name, unnest(depends_on) AS entries(dependency)
WHERE regenerate_all AND dependency NOT IN (SELECT insight FROM pending)"""

REBUILD_QUEUE = f"({PENDING_INSIGHTS}) UNION SELECT dependency FROM ({EXPAND_REGENERATE_REFERENCES})"

EXTRACT_WORKFLOW_IDS = """
SELECT insight, CAST(place AS int) AS token_no, workflow_id
FROM insight_status, unnest(string_split(status, ',')) WITH ORDINALITY AS tokens(workflow_id, place)
WHERE length(workflow_id) > 1 AND NOT regexp_matches(workflow_id, 'PENDING|PROCESSING')"""

LATEST_STATUS_WRITES = """
SELECT * FROM status_writes
QUALIFY row_number() OVER (PARTITION BY insight ORDER BY written_at DESC, write_id DESC) = 1"""

STARTING_STATUS_OF_WRITES = """
SELECT DISTINCT insight, write_id, write_kind, status FROM status_writes LEFT JOIN insight_status USING (insight)"""

CURRENT_DEFINITION_FILES = f"WITH {CURRENT_FILES_CTES} SELECT * FROM current_files"

UPSERT_STATUS_BATCHES = """WITH named AS (
    SELECT insight, list(DISTINCT write_kind) AS kinds FROM status_writes
    WHERE write_kind IN ('changed', 'regenerate', 'processed') GROUP BY insight
), steps AS (
    SELECT insight,
        CASE WHEN s.insight IS NULL THEN 'inserted' WHEN kinds IS NULL THEN 'kept' ELSE 'updated' END AS origin,
        if(list_contains(kinds, 'changed'), 'PENDING,' || coalesce(status, ' '), status) AS prepended,
        if(list_contains(kinds, 'regenerate'), 'PENDING,', prepended) AS replaced,
        if(list_contains(kinds, 'processed'), replace(coalesce(replaced, ' '), 'PROCESSING,', ''), replaced) AS removed
    FROM insight_status s FULL JOIN named USING (insight)
)
SELECT insight, removed AS status, origin FROM steps"""

RETIRE_DELETED_INSIGHTS = f"""WITH {CURRENT_FILES_CTES}, {LINES_CTES}, names(name) AS (
    SELECT insight_name FROM fingerprint_vault UNION SELECT insight FROM insight_status
    UNION SELECT insight_name FROM export_lines
), held AS (
    SELECT name,
        name NOT IN (SELECT split_part(file_path, '/', 1) FROM current_files WHERE contains(file_path, '/')) AS gone,
        (SELECT count(*) FROM fingerprint_vault WHERE insight_name = name) AS in_vault,
        (SELECT count(*) FROM insight_status WHERE insight = name) AS in_status,
        (SELECT count(*) FROM store WHERE insight_name = name) AS in_store
    FROM names WHERE name IS NOT NULL
)
SELECT name AS insight_name, gone AS retired, if(gone, 0, in_vault) AS vault_rows,
    if(gone, 0, in_status) AS status_rows, if(gone, 0, in_store) AS items,
    if(gone, in_vault + in_status + in_store, 0) AS removed_rows
FROM held"""
