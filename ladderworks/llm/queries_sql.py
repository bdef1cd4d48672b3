"""Brute-force (all-pairs) DuckDB SQL reference implementations of the exact searches in ``queries``."""

SIMILAR_DOCUMENTS = r"""
    WITH RECURSIVE
    split AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents),
    words AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
    shingles AS (
        SELECT DISTINCT doc_id,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                   AS shingle
        FROM words QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM common JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
    reached AS (
        SELECT doc_id, doc_id AS reaches FROM sizes
        UNION SELECT doc_id, other FROM reached JOIN links ON one = reaches)
    SELECT doc_id, n_shingles, min(reaches) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

NEAREST_EMBEDDINGS = """
    WITH whole AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
        FROM whole AS asked JOIN whole AS other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""
