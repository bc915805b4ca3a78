"""Straightforward DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

from cabstand.llm.license_templates import STANDARD_TEMPLATES

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER next_20 AS passage, count(*) OVER next_20 = 20 AS is_whole
    FROM words WINDOW next_20 AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT doc_id, word, place, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

LICENSE_SCAN = rf"""
WITH templates (license, template, text) AS (VALUES {", ".join(str(tuple(row)) for row in STANDARD_TEMPLATES)}),
texts AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pN]+') AS w
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM templates)
), shingles AS (
    SELECT DISTINCT doc_id, license, template,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, len(w) - 1)]) AS shingle
    FROM texts
), wanted AS (
    SELECT license, template, shingle, count(*) OVER (PARTITION BY license, template) AS size
    FROM shingles WHERE license IS NOT NULL
)
SELECT found.doc_id, wanted.license, wanted.template, count(*) / size AS containment
FROM shingles AS found JOIN wanted USING (shingle) WHERE found.license IS NULL
GROUP BY 1, 2, 3, size HAVING containment >= 0.8
"""

TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
