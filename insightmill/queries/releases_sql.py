"""DuckDB reference SQL for the expected results of `queries.releases`, with the released definitions inlined."""

from insightmill.queries.shared_sql import REQUESTS_CTES, is_not_blank


def build_released_insight_ctes(prefix: str, condition: str) -> str:
    """Build CTEs for the released insights over the visits matching `condition`, prefixing each name with `prefix`."""
    return f"""
{prefix}source AS (SELECT DISTINCT ON (visit_id) * FROM site_visits WHERE {condition}),
{prefix}clean AS (SELECT *, CAST(visited_at AS date) AS visit_day FROM {prefix}source WHERE visited_at IS NOT NULL),
{prefix}accounts AS (
    SELECT account_ref, count(*) AS visits, count(DISTINCT visit_day) AS active_days, sum(amount) AS revenue
    FROM {prefix}clean GROUP BY ALL
), {prefix}sites AS (SELECT site_code, count(*) AS visits, sum(amount) AS revenue FROM {prefix}clean GROUP BY ALL),
{prefix}ranked AS (
    SELECT site_code, product, sum(amount) AS revenue,
        rank() OVER (PARTITION BY site_code ORDER BY sum(amount) DESC) AS place, count(*) AS purchases
    FROM {prefix}clean WHERE amount IS NOT NULL GROUP BY site_code, product
), {prefix}gaps AS (
    SELECT site_code, product, CAST(s.revenue - r.revenue AS decimal(30,2)) AS other_revenue
    FROM {prefix}sites s JOIN {prefix}ranked r USING (site_code) WHERE place = 1 AND site_code <> chr(9)
), {prefix}channels AS (
    SELECT channel, site_code, count(*) AS visits FROM {prefix}source
    GROUP BY ROLLUP (channel, site_code) HAVING count(*) > 0
),
{prefix}refunds AS (SELECT DISTINCT visit_day FROM {prefix}clean WHERE amount < 0),
{prefix}margins AS (SELECT product, sum(amount - 1.25) AS margin FROM {prefix}clean GROUP BY ALL)"""


_ALL_VISITS_CTES = build_released_insight_ctes("", "true")
_EARLY_VISITS_CTES = build_released_insight_ctes(
    "early_", "received_at < TIMESTAMP '2025-03-24'"
)

REFRESH_ALL_DEFINITIONS = f"""WITH {_ALL_VISITS_CTES}
SELECT 'account_profile' AS insight_name, 'built' AS outcome, count(*) AS row_count,
    count(*) FILTER ({is_not_blank("account_ref")}) AS item_count FROM accounts
UNION ALL SELECT 'site_summary', 'built', count(*), count(*) FILTER ({is_not_blank("site_code")}) FROM sites
UNION ALL SELECT 'best_seller_gap', 'built', count(*), NULL FROM gaps
UNION ALL SELECT 'channel_rollup', 'built', count(*), NULL FROM channels
UNION ALL SELECT 'clean_visits', 'built', count(*), NULL FROM clean
UNION ALL SELECT 'refund_days', 'built', count(*), NULL FROM refunds
UNION ALL SELECT 'top_products', 'built', count(*), NULL FROM ranked WHERE place <= 3
UNION ALL SELECT unnest(['channel_list', 'draft_funnel', 'mobile_mix']), 'skipped', NULL, NULL
UNION ALL SELECT unnest(['page_depth', 'product_margin']), 'failed', NULL, NULL
UNION ALL SELECT 'margin_alerts', 'blocked', NULL, NULL"""

REFRESH_CHANGED_DEFINITIONS = f"""WITH {_ALL_VISITS_CTES}
SELECT 'account_profile' AS insight_name, 'unchanged' AS outcome, count(*) AS row_count, 4 AS column_count FROM accounts
UNION ALL SELECT 'best_seller_gap', 'built', count(*), 3 FROM gaps
UNION ALL SELECT 'channel_rollup', 'failed', count(*), 3 FROM channels
UNION ALL SELECT 'clean_visits', 'unchanged', count(*), 7 FROM clean
UNION ALL SELECT 'loyal_accounts', 'built', count(*), 2 FROM accounts WHERE active_days >= 7
UNION ALL SELECT 'margin_alerts', 'built', count(*), 2 FROM margins
    WHERE margin * 20 < (SELECT max(margin) FROM margins)
UNION ALL SELECT 'mobile_mix', 'built', count(*), 3 FROM (SELECT DISTINCT site_code, is_mobile FROM source)
UNION ALL SELECT 'product_margin', 'built', count(*), 2 FROM margins
UNION ALL SELECT 'refund_days', 'removed', count(*), 2 FROM refunds
UNION ALL SELECT 'site_summary', 'built', count(*), 3 FROM sites
UNION ALL SELECT 'top_products', 'built', count(*), 5 FROM ranked WHERE place <= 5
UNION ALL SELECT unnest(['channel_list', 'draft_funnel']), 'skipped', NULL, NULL
UNION ALL SELECT 'page_depth', 'failed', NULL, NULL"""

REFRESH_DEPENDENCY_CHAIN = f"WITH {_ALL_VISITS_CTES} SELECT * FROM gaps"

REFRESH_SCHEDULED_INSIGHTS = f"""WITH {_ALL_VISITS_CTES}, {_EARLY_VISITS_CTES}
SELECT 'clean_visits' AS insight_name, true AS rebuilt, count(*) AS row_count FROM clean
UNION ALL SELECT 'site_summary', true, count(*) FROM sites
UNION ALL SELECT 'account_profile', false, count(*) FROM early_accounts
UNION ALL SELECT 'best_seller_gap', false, count(*) FROM early_gaps
UNION ALL SELECT 'channel_rollup', false, count(*) FROM early_channels
UNION ALL SELECT 'refund_days', false, count(*) FROM early_refunds
UNION ALL SELECT 'top_products', false, count(*) FROM early_ranked WHERE place <= 3"""

RESUME_STOPPED_REFRESH = f"""
SELECT insight_name, row_count, 1 AS completed_builds FROM ({REFRESH_ALL_DEFINITIONS}) WHERE outcome = 'built'"""

RUN_HOURLY_CYCLE = f"""
SELECT insight_name, outcome, row_count, outcome <> 'built' AS processing
FROM ({REFRESH_ALL_DEFINITIONS}) WHERE outcome <> 'skipped'"""

SERVE_TYPED_LOOKUPS = f"""WITH {_ALL_VISITS_CTES}, {REQUESTS_CTES}
SELECT request_id, lookup_value, account_ref IS NOT NULL AS found, visits, active_days,
    CAST(CAST(revenue AS varchar) AS double) AS revenue
FROM requests LEFT JOIN (SELECT * FROM accounts WHERE {is_not_blank("account_ref")})
    ON account_ref = if(key_name = 'account_ref', lookup_value, NULL)
WHERE method_name = 'get_account_profile'"""

BUILD_WITH_API_ENTRIES = f"""WITH entries(insight_name, route, fields, unservable_columns) AS (VALUES
    ('account_profile', 'keyed', 'account_ref: String!, visits: Int, active_days: Int, revenue: Float', []),
    ('best_seller_gap', 'table', 'site_code: String!, product: String, other_revenue: Float', []),
    ('channel_rollup', 'table', 'channel: String!, site_code: String, visits: Int', []),
    ('clean_visits', 'table',
     'visit_id: Int, account_ref: String!, site_code: String, channel: String, product: String, amount: Float',
     ['visit_day']),
    ('loyal_accounts', 'table', 'account_ref: String!, revenue: Float', []),
    ('margin_alerts', 'table', 'product: String!, margin: Float', []),
    ('mobile_mix', 'table', 'site_code: String!, is_mobile: Boolean, visits: Int', []),
    ('product_margin', 'table', 'product: String!, margin: Float', []),
    ('refund_days', 'table', 'refunds: Int', ['visit_day']),
    ('site_summary', 'keyed', 'site_code: String!, visits: Int, revenue: Float', []),
    ('top_products', 'table', 'site_code: String!, product: String, revenue: Float, place: Int, purchases: Int', []))
SELECT insight_name, route, string_split(fields, ', ') AS api_fields, unservable_columns,
    len(unservable_columns) = 0 AS servable, row_count
FROM entries JOIN ({REFRESH_CHANGED_DEFINITIONS}) USING (insight_name)"""

# First-edition insights that have a lookup key, as name -> (route, key column, source relation, columns).
_VISIT_COLUMNS = "visit_id, account_ref, site_code, channel, product, amount, visit_day"
_SERVED_INSIGHTS = {
    "account_profile": (
        "keyed",
        "account_ref",
        "accounts",
        "account_ref, visits, active_days, revenue",
    ),
    "best_seller_gap": (
        "table",
        "site_code",
        "gaps",
        "site_code, product, other_revenue",
    ),
    "channel_rollup": ("table", "channel", "channels", "channel, site_code, visits"),
    "clean_visits": ("table", "account_ref", "clean", _VISIT_COLUMNS),
    "site_summary": ("keyed", "site_code", "sites", "site_code, visits, revenue"),
    "top_products": (
        "table",
        "site_code",
        "(FROM ranked WHERE place <= 3)",
        "site_code, product, revenue, place",
    ),
}
_ROUTES = ", ".join(
    f"('{name}', '{route}', '{key}')"
    for name, (route, key, _, _) in _SERVED_INSIGHTS.items()
)
_SMALLEST_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS target, {key} AS lookup_value, [{columns.replace(",", "::varchar,")}::varchar] AS cells
    FROM {relation} WHERE {is_not_blank(key) if route == "keyed" else "true"}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {columns.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1"""
    for name, (route, key, relation, columns) in _SERVED_INSIGHTS.items()
)

SERVE_ROUTED_LOOKUPS = f"""WITH {_ALL_VISITS_CTES}, {REQUESTS_CTES}, smallest AS ({_SMALLEST_ROWS}),
routes(target, route, insight_key) AS (VALUES {_ROUTES}, ('refund_days', 'table', NULL)),
asked AS (SELECT * REPLACE (if(target = 'site_visits', 'clean_visits', target) AS target) FROM requests)
SELECT request_id,
    CASE WHEN target IS NULL OR lookup_value IS NULL THEN 'bad_request'
         WHEN route IS NULL THEN 'unknown_insight'
         WHEN key_name IS DISTINCT FROM insight_key THEN 'wrong_key'
         WHEN cells IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    if(outcome IN ('miss', 'hit'), route, NULL) AS route, if(outcome = 'hit', cells, NULL) AS cells
FROM asked LEFT JOIN routes USING (target) LEFT JOIN smallest USING (target, lookup_value)"""

# Expected contents after both editions are built, as name -> (declared columns, query returning them in that order).
_SAVED_QUERIES = {
    "account_profile": ("account_ref, visits, active_days, revenue", "FROM accounts"),
    "best_seller_gap": ("site_code, product, other_revenue", "FROM gaps"),
    "channel_rollup": ("channel, site_code, visits", "FROM channels"),
    "clean_visits": (_VISIT_COLUMNS, f"SELECT {_VISIT_COLUMNS} FROM clean"),
    "loyal_accounts": (
        "account_ref, revenue",
        "SELECT account_ref, revenue FROM accounts WHERE active_days >= 7",
    ),
    "margin_alerts": (
        "product, margin",
        "FROM margins WHERE margin * 20 < (SELECT max(margin) FROM margins)",
    ),
    "mobile_mix": (
        "site_code, is_mobile, visits",
        "SELECT site_code, is_mobile, count(*) FROM source GROUP BY ALL",
    ),
    "product_margin": ("product, margin", "FROM margins"),
    "refund_days": (
        "visit_day, refunds",
        "SELECT visit_day, count(*) FROM clean WHERE amount < 0 GROUP BY ALL",
    ),
    "site_summary": ("site_code, visits, revenue", "FROM sites"),
    "top_products": (
        "site_code, product, revenue, place, purchases",
        "FROM ranked WHERE place <= 5",
    ),
}

REOPEN_SAVED_QUERIES = f"WITH {_ALL_VISITS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS insight_name, string_split('{columns}', ', ') AS column_names,
        [{columns.replace(",", "::varchar,")}::varchar] AS cells FROM ({query}) AS stored({columns})"""
    for name, (columns, query) in _SAVED_QUERIES.items()
)
