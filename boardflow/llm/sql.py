"""DuckDB reference queries for the corpus jobs with exact expected results. Ids must be unique and non-null."""

from __future__ import annotations

import string

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(size: str) -> str:
    """Build a SQL expression that lists all n-grams of length `size` in a row's `words`."""
    return f"[array_to_string(words[first : first + {size} - 1], ' ') FOR first IN range(1, len(words) - {size} + 2)]"


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT doc_id, unnest(list_distinct({_ngrams_sql("least(len(words), 3)")})) AS shingle
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size, unnest({_ngrams_sql("least(len(words), 10)")}) AS run
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest({_ngrams_sql("size")}) AS run, unnest(range(len(words) - size + 1)) AS start
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    NULL::VARCHAR AS problem
FROM payloads"""
