"""DuckDB reference versions of the corpus queries expressible in SQL. They compare all pairs as an independent check."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
           FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM placed QUALIFY place >= least(total, 5)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY one, other),
links AS (SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
          WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, one) AS (SELECT doc_id, doc_id FROM texts
                         UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
