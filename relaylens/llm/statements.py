"""Brute-force DuckDB reference queries used to validate job results."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT line, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN sha256(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY line ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT removed GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (line)
"""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1] FOR place IN range(1, 160, 5)],
        ''
    ) AS payload_digest,
    CASE WHEN page_id IS DISTINCT FROM response THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id IS DISTINCT FROM response THEN response END AS refers_to,
    NULL::VARCHAR AS error
FROM payloads
"""

JACCARD_JOIN = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT line, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY line) AS size FROM shingles
), links AS (
    SELECT one.line, other.line AS other
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.line != other.line
    GROUP BY one.line, other.line, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT line, doc_id AS source FROM texts
    UNION
    SELECT other, source FROM reached JOIN links USING (line)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.line = texts.line) AS n_shingles,
    (SELECT min(source) FROM reached WHERE reached.line = texts.line) AS component_id
FROM texts
"""
