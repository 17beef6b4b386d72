"""Brute-force reference implementations of the three deduplication queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from sortyard.llm.columns import WORD


def _connected_components_sql(nodes_sql: str) -> str:
    """Build SQL giving each ``node`` its ``component_id`` over the symmetric edges ``links`` (a, b)."""
    return f"""
    WITH RECURSIVE reached(node, other) AS (
        SELECT node, node FROM ({nodes_sql}) nodes(node)
        UNION SELECT node, b FROM reached JOIN links ON a = other)
    SELECT node, min(other) AS component_id FROM reached GROUP BY node"""


NEAR_DUPLICATE_DOCUMENTS = f"""
WITH worded AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, '{WORD}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: words[i + 1:i + 5])) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*)))
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN ({_connected_components_sql("SELECT doc_id FROM documents")}) ON node = doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
          AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM embeddings JOIN ({_connected_components_sql("SELECT vec_id FROM embeddings")}) ON node = vec_id
"""

DOCUMENTS_WITHOUT_REPEATS = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD}') AS list FROM documents)),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
judged AS (
    SELECT *, len(passage) = 20
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
