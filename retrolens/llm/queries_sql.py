"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase


def _words(pattern: str) -> str:
    lowercase_sql = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_BETWEEN_PUNCTUATION = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BETWEEN_WHITE_SPACE = _words(r"[^\x20\x09-\x0D]+")

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_BETWEEN_PUNCTUATION} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_BETWEEN_PUNCTUATION} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS place,
           unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, sign(len(words))))
    ]) AS shingles
    FROM (SELECT doc_id, {_BETWEEN_WHITE_SPACE} AS words FROM documents)
), held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           '{ascii_uppercase}234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1] FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
      FROM pages)
"""
