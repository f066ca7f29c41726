"""DuckDB reference SQL for the corpus queries: full results, or only their model-independent columns."""

LANGUAGE_MODEL_SCORES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split),
trigrams AS (
    SELECT *, lag(c) OVER along AS b, lag(c, 2) OVER along AS a
    FROM placed WINDOW along AS (PARTITION BY doc ORDER BY place)),
counted AS (
    SELECT doc, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc) AS n0,
           count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc) AS n1,
           count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc) AS n2,
           count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc) AS n3
    FROM trigrams),
scored AS (
    SELECT doc, least(place, 3) - (n1 > 0)::INT - (n2 > 0)::INT - (n3 > 0)::INT AS backoffs,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER along WHEN n2 > 0 THEN n2 / lag(n1) OVER along
                WHEN n1 > 0 THEN n1 / n0 ELSE 1 / (n0 + 1) END AS ratio
    FROM counted WINDOW along AS (PARTITION BY doc ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc) GROUP BY doc, doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.weights, other.weights)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id WHERE asking.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM pairs QUALIFY rank <= 20
"""

LICENSE_PHRASES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
phrases AS (
    SELECT doc, place, word || ' ' || lead(word) OVER along AS two, lead(word, 2) OVER along AS third
    FROM placed WINDOW along AS (PARTITION BY doc ORDER BY place)),
found AS (
    SELECT doc, place,
           CASE WHEN two = 'cc by' THEN 'cc-by' WHEN two = 'general public' AND third = 'license' THEN 'gpl'
                WHEN two = 'all rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM phrases WHERE label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc) GROUP BY doc, doc_id, n_words
"""
