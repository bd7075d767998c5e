"""Shared DuckDB SQL fragments: expression builders and common table expressions (CTEs)."""

WHITE_SPACE = r"\s\pZ\x0b\x1c-\x1f\x85"


def is_strict_json(text: str) -> str:
    """Build a predicate that checks `text` is strict JSON. DuckDB's own check allows trailing commas and NaN."""
    without_string_contents = (
        rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    )
    return rf"(json_valid({text}) AND NOT regexp_matches({without_string_contents}, '(?i),\s*[\]}}]|nan|inf'))"


def json_object_or_null(text: str) -> str:
    """Build an expression that returns `text` if it is a strict JSON object, otherwise null."""
    return rf"CASE WHEN {is_strict_json(text)} AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def json_pointer(name: str) -> str:
    """Build an expression for the escaped JSON pointer to a top-level field."""
    return f"'/' || replace(replace({name}, '~', '~0'), '/', '~1')"


def string_member(document: str, name: str) -> str:
    """Build an expression that extracts a top-level JSON field if it is a string, otherwise null."""
    path = json_pointer(name)
    return f"CASE WHEN json_type({document}, {path}) = 'VARCHAR' THEN json_extract_string({document}, {path}) END"


def is_not_blank(text: str) -> str:
    """Build a predicate that checks `text` contains a non-whitespace character."""
    return f"regexp_matches({text}, '[^{WHITE_SPACE}]')"


def folders(name: str, listing: str, group_columns: str = "") -> str:
    """Build CTEs that validate the definition folders in a file listing, separately per value of `group_columns`."""
    return f"""
{name}_bytes AS (
    SELECT {group_columns} split_part(file_path, '/', 1) AS insight_name,
        max(file_bytes) FILTER (file_path = insight_name || '/config.json') AS config_bytes,
        max(file_bytes) FILTER (file_path = insight_name || '/' || insight_name || '.hql') AS query_bytes,
        max(file_bytes) FILTER (file_path = insight_name || '/' || insight_name || '.ddl') AS ddl_bytes
    FROM (SELECT *, split_part(file_path, '/', 1) AS insight_name FROM {listing})
    WHERE contains(file_path, '/') GROUP BY ALL
), {name}_parsed AS (
    SELECT *, {json_object_or_null("try(decode(config_bytes))")} AS config FROM {name}_bytes
), {name} AS (
    SELECT *, {string_member("config", "'version'")} AS insight_version,
        CASE WHEN config_bytes IS NULL THEN 'no_config'
             WHEN config IS NULL THEN 'bad_config'
             WHEN json_type(config, '/run_code') IS NULL THEN 'no_run_code'
             WHEN {string_member("config", "'run_code'")} = 'PARK' THEN 'parked'
             WHEN query_bytes IS NULL THEN 'no_query'
             WHEN ddl_bytes IS NULL THEN 'no_ddl'
             WHEN insight_version IS NULL THEN 'bad_version'
             ELSE 'active' END AS verdict,
        CASE WHEN verdict = 'active' THEN md5(config_bytes || query_bytes || ddl_bytes) END AS csum,
        [entry ->> '$' FOR entry IN json_extract(config, '$.depends_on[*]') IF json_type(entry) = 'VARCHAR']
            AS depends_on,
        coalesce(lower({string_member("config", "'regenerate'")}) = 'all', false) AS regenerate_all
    FROM {name}_parsed
)"""


def build_column_entries_cte(name: str, ddl_relation: str) -> str:
    """Build CTEs that parse the DDL column lists in an `(insight_name, text)` relation into one row per column."""
    return rf"""
{name}_pieces AS (
    SELECT insight_name, piece, place,
        coalesce(sum(len(regexp_extract_all(piece, '[(<]')) - len(regexp_extract_all(piece, '[)>]'))) OVER (
            PARTITION BY insight_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS depth
    FROM {ddl_relation}, unnest(string_split(lower(text), ',')) WITH ORDINALITY AS pieces(piece, place)
), {name}_joined AS (
    SELECT insight_name, entry_no, string_agg(piece, ',' ORDER BY place) AS entry
    FROM (SELECT *, count_if(depth = 0) OVER (PARTITION BY insight_name ORDER BY place) AS entry_no
          FROM {name}_pieces)
    GROUP BY ALL
), {name} AS (
    SELECT insight_name, CAST(row_number() OVER (PARTITION BY insight_name ORDER BY entry_no) AS int) AS column_no,
        words[1] AS column_name, coalesce(array_to_string(words[2:], ''), '') AS declared_type
    FROM (SELECT *, regexp_extract_all(entry, '[^{WHITE_SPACE}]+') AS words FROM {name}_joined)
    WHERE len(words) > 0
)"""


def build_loaded_items_cte(name: str, export_query: str) -> str:
    """Build CTEs for each export's items after the distinct rows in `export_query` round-trip through files."""
    return f"""
{name}_lines AS (
    SELECT insight_name, exported_at, input_file, item, min(key_name) OVER file AS file_key,
        row_number() OVER (file ORDER BY line_no, piece) AS line_position, {json_object_or_null("item")} AS record
    FROM ({export_query}), unnest(string_split(line_text, chr(10))) WITH ORDINALITY AS pieces(item, piece)
    WINDOW file AS (PARTITION BY insight_name, exported_at, input_file)
), {name} AS (
    SELECT *, {string_member("record", "file_key")} AS item_key FROM {name}_lines WHERE {is_not_blank("item_key")}
    QUALIFY row_number() OVER (
        PARTITION BY insight_name, exported_at, item_key ORDER BY input_file DESC, line_position DESC) = 1
)"""


DEFINITIONS_CTES = f"""{folders("folders", "definition_files")},
configs AS (SELECT * FROM folders WHERE config IS NOT NULL),
active AS (SELECT * FROM folders WHERE verdict = 'active'),
edges AS (SELECT DISTINCT insight_name, unnest(depends_on) AS dependency FROM configs)"""

DECLARED_COLUMNS_CTES = f"""{DEFINITIONS_CTES},
column_lists AS (SELECT insight_name, try(decode(ddl_bytes)) AS text FROM folders WHERE text IS NOT NULL),
{build_column_entries_cte("declared", "column_lists")}"""

PENDING = "pending AS (SELECT * FROM insight_status WHERE contains(status, 'PENDING'))"

CURRENT_FILES_CTES = """
last_uploads AS (
    SELECT * FROM definition_uploads
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
), current_files AS (
    SELECT * FROM definition_files ANTI JOIN last_uploads USING (file_path)
    UNION ALL
    SELECT file_path, file_bytes, uploaded_at FROM last_uploads WHERE file_bytes IS NOT NULL
)"""

LINES_CTES = f"""
delivered AS (
    SELECT *, CASE WHEN {is_not_blank("key_text")} THEN key_text END AS item_key
    FROM (SELECT *, {string_member("record", "key_name")} AS key_text
          FROM (SELECT *, {json_object_or_null("line_text")} AS record FROM export_lines))
), lines AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM delivered
), exports AS (
    SELECT *, row_number() OVER (PARTITION BY insight_name ORDER BY exported_at DESC) AS age
    FROM (SELECT DISTINCT insight_name, exported_at FROM export_lines)
), items AS (
    SELECT insight_name, exported_at, age, item_key, line_text AS item, input_file
    FROM lines JOIN exports USING (insight_name, exported_at) WHERE item_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY insight_name, exported_at, item_key ORDER BY input_file DESC, line_no DESC) = 1
), store AS (SELECT * FROM items WHERE age = 1)"""

REQUESTS_CTES = f"""
deliveries AS (
    SELECT *, {string_member("document", "key_name")} AS lookup_value,
        CASE WHEN starts_with(method_name, 'get_') THEN substr(method_name, 5) END AS target
    FROM (SELECT *, {json_object_or_null("arguments")} AS document FROM lookup_requests)
), requests AS (SELECT DISTINCT * FROM deliveries)"""

VISITS_CTE = "visits AS (SELECT DISTINCT ON (visit_id) * FROM site_visits)"
