"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeated AS (SELECT passage, true AS repeats FROM windows GROUP BY passage HAVING count(passage) > 1),
judged AS (
    SELECT doc_id, word, place, count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS gone
    FROM windows LEFT JOIN repeated USING (passage))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

# The columns of `quality_verdicts` that do not depend on the trained models.
BASE_QUALITY_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT number, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (SELECT lang, term, count(*) AS overall FROM uses GROUP BY ALL HAVING count(DISTINCT number) >= 30),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, overall::hugeint AS overall, count(number)::hugeint AS own
    FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000 * (own + 5) // sum(own + 5) OVER whole AS p,
        1 + 1000000000 * (overall + 5) // sum(overall + 5) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS value
    FROM shares one JOIN shares other USING (lang, term) GROUP BY ALL),
pairs AS (
    SELECT lang, one.source, other.source AS item FROM groups one JOIN groups other USING (lang)
    WHERE one.source <> other.source),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::bigint AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL SELECT lang, source, 'term', term, (p - q)::bigint FROM shares WHERE own > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""
