"""DuckDB SQL reference implementations of two corpus jobs, used by the tests to verify the jobs' output."""

_DOCUMENTS = "(SELECT doc_id, max(coalesce(text, '')) AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id)"

EXACT_DEDUP = rf"""
WITH contents AS (
    SELECT doc_id, length(text) AS size, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content FROM {_DOCUMENTS}
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM contents
"""

NGRAM_JACCARD_JOIN = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM {_DOCUMENTS}
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', run[1], run[2], run[3]) AS shingle
    FROM (SELECT doc_id, unnest(list_zip(w, w[2:], w[3:])[:greatest(len(w) - 2, 1)]) AS run FROM words)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, two
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS two, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = two
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, two FROM reached JOIN links ON one = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
