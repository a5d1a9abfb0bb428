"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"


def _build_ngrams_sql(table: str, key: str, words_expr: str, ngram_size: int) -> str:
    """Build a subquery with one n-gram of up to ``ngram_size`` words per word position.

    Each row has the key, the text's word count (``n``), the start position (``place``) and the n-gram (``run``).
    """
    return f"""(
    SELECT {key}, n, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (SELECT {key}, number, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM (SELECT {key}, row_number() OVER () AS number, {words_expr} AS words FROM {table})))"""


CONTAMINATION = f"""
WITH windows AS (
    SELECT DISTINCT item_id, run FROM {_build_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS, 10)}
    WHERE len(run) = least(n, 10)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, place + unnest(range(len(w.run))) AS hit
    FROM {_build_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_WORDS, 10)} d
         JOIN windows w ON d.run[1] = w.run[1] AND d.run[1:len(w.run)] = w.run
), per_document AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS joined
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len({_ALPHANUMERIC_WORDS}) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(joined, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN per_document USING (doc_id)
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM {_build_ngrams_sql("documents", "doc_id", _WHITESPACE_SPLIT_WORDS, 4)} WHERE len(run) = least(n, 4)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM payloads
"""
