"""DuckDB reference SQL for the queries in `queries.dependencies`."""

from insightmill.queries.shared_sql import (
    DEFINITIONS_CTES,
    PENDING,
    json_object_or_null,
    string_member,
)

REGENERATE_CLOSURE = f"""WITH RECURSIVE {DEFINITIONS_CTES}, {PENDING}, reached(name, hops) USING KEY (name) AS (
    SELECT insight, 0 FROM pending
    UNION ALL
    SELECT DISTINCT dependency, hops + 1
    FROM reached JOIN edges ON insight_name = name JOIN configs USING (insight_name)
    WHERE regenerate_all AND dependency NOT IN (SELECT name FROM recurring.reached)
)
SELECT name AS insight_name, hops FROM reached"""

DOWNSTREAM_IMPACT = f"""WITH RECURSIVE {DEFINITIONS_CTES}, {PENDING}, reached(name, hops, seed) USING KEY (name) AS (
    SELECT insight, 0, insight FROM pending
    UNION ALL
    SELECT insight_name, hops + 1, min(seed) FROM reached JOIN edges ON dependency = name
    WHERE insight_name NOT IN (SELECT name FROM recurring.reached) GROUP BY insight_name, hops
)
SELECT name AS insight_name, hops, seed AS nearest_seed FROM reached WHERE hops > 0"""

_REACHABILITY_CTES = f"""{DEFINITIONS_CTES}, reaches(origin, target) AS (
    SELECT * FROM edges UNION SELECT origin, dependency FROM reaches JOIN edges ON insight_name = target
)"""

BUILD_WAVES = f"""WITH RECURSIVE {_REACHABILITY_CTES}, stuck AS (
    SELECT origin FROM reaches
    WHERE target NOT IN (SELECT insight_name FROM configs)
        OR target IN (SELECT origin FROM reaches WHERE origin = target)
), depths(name, depth) AS (
    SELECT insight_name, 0 FROM configs WHERE len(depends_on) = 0
    UNION
    SELECT insight_name, depth + 1 FROM depths JOIN edges ON dependency = name WHERE insight_name NOT IN (FROM stuck)
)
SELECT insight_name, CAST(len(list_distinct(depends_on)) AS int) AS dependency_count,
    (SELECT max(depth) FROM depths WHERE name = insight_name) AS wave
FROM configs"""

DEPENDENCY_CYCLES = f"""WITH RECURSIVE {_REACHABILITY_CTES}
SELECT there.origin AS insight_name, min(there.target) AS cycle_id, count(*) AS cycle_size
FROM reaches there JOIN reaches back ON back.origin = there.target AND back.target = there.origin GROUP BY ALL"""

DEPENDENCY_GROUPS = f"""WITH RECURSIVE {DEFINITIONS_CTES}, inside AS (
    SELECT * FROM edges WHERE dependency IN (SELECT insight_name FROM configs)
), links(here, there) AS (
    SELECT * FROM inside UNION SELECT dependency, insight_name FROM inside
), labels(name, label) USING KEY (name) AS (
    SELECT insight_name, insight_name FROM configs
    UNION ALL
    SELECT there, min(sent.label) FROM labels sent JOIN links ON here = sent.name
    JOIN recurring.labels held ON held.name = there WHERE sent.label < held.label GROUP BY there
)
SELECT name AS insight_name, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels"""

LINEAGE_FINGERPRINTS = f"""WITH RECURSIVE {DEFINITIONS_CTES}, needs AS (
    SELECT insight_name, csum, dependency FROM active JOIN edges USING (insight_name)
    WHERE dependency IN (SELECT insight_name FROM active)
), hashed(name, lineage_csum) USING KEY (name) AS (
    SELECT insight_name, md5(csum) FROM active ANTI JOIN needs USING (insight_name)
    UNION ALL
    SELECT insight_name, md5(csum || string_agg(lineage_csum, '' ORDER BY dependency))
    FROM needs LEFT JOIN recurring.hashed ON name = dependency
    WHERE insight_name IN (SELECT insight_name FROM needs JOIN hashed ON name = dependency)
    GROUP BY insight_name, csum HAVING count(name) = count(*)
)
SELECT insight_name, csum, lineage_csum FROM active LEFT JOIN hashed ON name = insight_name"""

AUDIT_DEPENDENCIES = rf"""WITH {DEFINITIONS_CTES}, audited AS (
    SELECT insight_name, depends_on,
        lower(regexp_replace(try(decode(query_bytes)), '(?s)--[^\n]*|/\*.*?\*/|''([^''\\]|\\.)*''', ' ', 'g')) AS code
    FROM configs WHERE code IS NOT NULL
), used AS (
    SELECT insight_name, string_split(mention, '.')[-1] AS other_name
    FROM audited, unnest(regexp_extract_all(code, '\b(from|join)\s+([\w.]+)', 2)) AS mentions(mention)
    WHERE other_name IN (SELECT lower(insight_name) FROM folders)
), listed AS (SELECT insight_name, lower(unnest(depends_on)) AS other_name FROM audited)
SELECT *, 'undeclared' AS finding FROM (FROM used EXCEPT FROM listed)
UNION ALL SELECT *, 'unused' FROM (FROM listed EXCEPT FROM used)"""

_NOTICES_CTES = f"""notices AS (
    SELECT DISTINCT notice_id, subject, published_at, {string_member("body", "'insight_name'")} AS name
    FROM (SELECT *, {json_object_or_null("message_body")} AS body FROM run_notices)
), successes AS (
    SELECT name, max(published_at) AS last_success FROM notices WHERE subject = 'SUCCEEDED' GROUP BY name
)"""

OVERDUE_INSIGHTS = f"""WITH {DEFINITIONS_CTES}, {_NOTICES_CTES},
periods(frequency, period) AS (VALUES ('hourly', 1), ('daily', 24), ('weekly', 168))
SELECT insight_name, frequency, last_success,
    (SELECT count(*) FROM notices WHERE notices.name = insight_name AND subject = 'FAILURE'
        AND published_at > coalesce(last_success, '-infinity')) AS failures_since,
    CASE WHEN last_success IS NULL THEN 'never'
         WHEN (SELECT max(published_at) FROM run_notices) > last_success + to_hours(period) THEN 'overdue'
         ELSE 'fresh' END AS freshness
FROM configs JOIN periods ON frequency = {string_member("config", "'frequency'")}
LEFT JOIN successes ON name = insight_name WHERE verdict <> 'parked'"""

STALE_DEPENDENTS = f"""WITH {DEFINITIONS_CTES}, {_NOTICES_CTES}
SELECT insight_name, dependency, own.last_success AS built_at, other.last_success AS dependency_built_at
FROM edges JOIN successes own ON own.name = insight_name JOIN successes other ON other.name = dependency
WHERE other.last_success > own.last_success"""

# Ground-truth labels for evaluating the predicted failure risks.
STATEMENT_OUTCOMES = f"""WITH {_NOTICES_CTES}
SELECT notice_id, name, published_at, subject = 'FAILURE' AS failed FROM notices
WHERE name IS NOT NULL AND subject IN ('SUCCEEDED', 'FAILURE')"""
