"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT serial, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT serial, place, word,
           coalesce(passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false)
               AS seen
    FROM windows
), remaining AS (
    SELECT serial, place, word
    FROM judged
    QUALIFY NOT bool_or(seen) OVER (PARTITION BY serial ORDER BY place ROWS 49 PRECEDING)
), kept AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM remaining
    GROUP BY serial
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (serial)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, vec_id, embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT serial, vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM vectors
), scores AS (
    SELECT q.serial, q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c USING (axis)
    WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
    GROUP BY q.serial, q.vec_id, c.serial, c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY serial ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 10
"""
