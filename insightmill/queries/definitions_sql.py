"""DuckDB reference SQL for the queries in `queries.definitions`."""

from insightmill.queries.shared_sql import (
    CURRENT_FILES_CTES,
    DECLARED_COLUMNS_CTES,
    DEFINITIONS_CTES,
    build_column_entries_cte,
    folders,
    string_member,
)

SCAN_DEFINITION_BUNDLES = f"""WITH {DEFINITIONS_CTES}
SELECT insight_name, config_bytes, query_bytes, ddl_bytes FROM folders
WHERE config_bytes IS NOT NULL AND query_bytes IS NOT NULL AND ddl_bytes IS NOT NULL"""

SCAN_DEFINITION_FOLDER = (
    f"{SCAN_DEFINITION_BUNDLES} AND insight_name NOT IN ('', '.', '..')"
)

VALIDATE_DEFINITIONS = (
    f"WITH {DEFINITIONS_CTES} SELECT insight_name, verdict FROM folders"
)

UNPARKED_INSIGHTS = f"""WITH {DEFINITIONS_CTES}
SELECT insight_name FROM configs WHERE verdict NOT IN ('no_run_code', 'parked')"""

NORMALIZE_CONFIGS = f"""WITH {DEFINITIONS_CTES}, given AS (
    SELECT *, {string_member("config", "'type'")} AS engine,
        {string_member("config", "'frequency'")} AS frequency,
        {string_member("config", "'storage'")} AS storage,
        {string_member("config", "'email'")} AS email,
        {string_member("config", "'insight_key'")} AS insight_key
    FROM configs
)
SELECT insight_name, if(lower(engine) = 'emr', 'emr', 'athena') AS engine,
    if(frequency IN ('once', 'hourly', 'daily', 'weekly'), frequency, 'None') AS frequency,
    if(storage = 'dynamo', 'dynamo', 's3') AS storage,
    if(ends_with(email, '@example.com'), email, 'insights@example.com') AS email,
    insight_key, depends_on, regenerate_all
FROM given"""

_API_COLUMNS_CTES = rf"""{DECLARED_COLUMNS_CTES}, scalars(declared_type, api) AS (
    VALUES ('string', 'String'), ('smallint', 'Int'), ('int', 'Int'), ('bigint', 'Int'),
           ('float', 'Float'), ('double', 'Float'), ('decimal', 'Float'), ('boolean', 'Boolean')
), served AS (
    SELECT * FROM scalars UNION ALL SELECT 'array<' || declared_type || '>', '[' || api || ']' FROM scalars
), api_columns AS (
    SELECT insight_name, column_no, column_name, declared_type,
        if(declared_type LIKE 'decimal(%)', 'Float', api)
            || if(lower({string_member("config", "'insight_key'")}) = column_name, '!', '') AS api_type
    FROM declared LEFT JOIN served USING (declared_type) LEFT JOIN configs USING (insight_name)
)"""

DERIVE_API_SCHEMA = f"WITH {_API_COLUMNS_CTES} SELECT * FROM api_columns"

RENDER_API_TYPES = f"""WITH {_API_COLUMNS_CTES}, gathered AS (
    SELECT insight_name, string_agg(column_name || ': ' || api_type, chr(10) ORDER BY column_no) AS body,
        first(column_name || ': ' || api_type ORDER BY column_no) FILTER (api_type LIKE '%!') AS argument,
        CASE WHEN count(api_type) < count(column_no) THEN 'unsupported_type'
             WHEN argument IS NULL THEN 'no_key'
             WHEN NOT regexp_full_match(insight_name, '[A-Za-z_][A-Za-z0-9_]*') OR starts_with(insight_name, '__')
                 OR insight_name IN ('Boolean', 'Float', 'ID', 'Int', 'Mutation', 'Query', 'String', 'Subscription')
                 THEN 'bad_type_name'
             WHEN bool_or(NOT regexp_full_match(column_name, '[a-z_][a-z0-9_]*') OR starts_with(column_name, '__'))
                 THEN 'bad_field_name'
             WHEN count(DISTINCT column_name) < count(*) THEN 'repeated_field' END AS obstacle
    FROM column_lists LEFT JOIN api_columns USING (insight_name) GROUP BY insight_name
)
SELECT insight_name,
    if(obstacle IS NULL, concat_ws(chr(10), 'type ' || insight_name || ' {{', body, '}}', ''), NULL) AS type_definition,
    if(obstacle IS NULL, 'get_' || insight_name || '(' || argument || '): ' || insight_name, NULL) AS query_field,
    obstacle
FROM gathered"""

REPLAY_HOURLY_DETECTION = f"""WITH passes AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS folder,
        date_trunc('hour', uploaded_at) + INTERVAL 1 HOUR AS pass_at
    FROM definition_uploads
), moments AS (
    SELECT folder, pass_at AS moment FROM passes UNION SELECT folder, pass_at - INTERVAL 1 HOUR FROM passes
), writes AS (
    SELECT file_path, file_bytes, uploaded_at, upload_id FROM definition_uploads
    UNION ALL SELECT file_path, file_bytes, TIMESTAMP '-infinity', 0 FROM definition_files
), files_then AS (
    SELECT moment, file_path, file_bytes
    FROM moments JOIN writes ON folder = split_part(file_path, '/', 1) AND uploaded_at < moment
    QUALIFY row_number() OVER (PARTITION BY moment, file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
), {folders("states", "files_then", "moment,")}
SELECT folder AS insight_name, pass_at, later.insight_version, later.csum, earlier.csum AS previous_csum
FROM passes
JOIN states later ON later.insight_name = folder AND later.moment = pass_at
LEFT JOIN states earlier ON earlier.insight_name = folder AND earlier.moment = pass_at - INTERVAL 1 HOUR
WHERE later.csum IS NOT NULL AND later.csum IS DISTINCT FROM earlier.csum"""

COLUMN_LIST_CHANGES = f"""WITH {DECLARED_COLUMNS_CTES}, {CURRENT_FILES_CTES}, new_lists AS (
    SELECT insight_name, try(decode(file_bytes)) AS text
    FROM (SELECT insight_name FROM column_lists)
    JOIN last_uploads ON file_path = insight_name || '/' || insight_name || '.ddl' WHERE text IS NOT NULL
), {build_column_entries_cte("uploaded", "new_lists")}, earlier AS (
    SELECT insight_name, column_name, min(column_no) AS old_position, arg_min(declared_type, column_no) AS old_type
    FROM declared SEMI JOIN new_lists USING (insight_name) GROUP BY ALL
), later AS (
    SELECT insight_name, column_name, min(column_no) AS new_position, arg_min(declared_type, column_no) AS new_type
    FROM uploaded GROUP BY ALL
)
SELECT insight_name, column_name,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'dropped'
         WHEN old_type <> new_type THEN 'retyped' WHEN old_position <> new_position THEN 'moved' END AS change_kind,
    old_type, new_type, old_position, new_position
FROM earlier FULL JOIN later USING (insight_name, column_name) WHERE change_kind IS NOT NULL"""

ORPHANED_STATE = f"""WITH {CURRENT_FILES_CTES}, names(name) AS (
    SELECT insight_name FROM fingerprint_vault UNION SELECT insight FROM insight_status
    UNION SELECT insight_name FROM export_lines
)
SELECT name AS insight_name, (SELECT count(*) FROM fingerprint_vault v WHERE v.insight_name = name) AS vault_rows,
    name IN (SELECT insight FROM insight_status) AS has_status,
    (SELECT count(DISTINCT input_file) FROM export_lines e WHERE e.insight_name = name) AS export_files
FROM names WHERE name IS NOT NULL
    AND name NOT IN (SELECT split_part(file_path, '/', 1) FROM current_files WHERE contains(file_path, '/'))"""
