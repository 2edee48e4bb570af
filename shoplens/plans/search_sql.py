"""Vector search on given vectors as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

NEAREST_VECTORS_SQL = """
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) > 0
      AND NOT list_contains(list_transform(embedding, lambda x: x IS NULL), true)
      AND list_contains(list_transform(embedding, lambda x: x <> 0), true)),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id,
           list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
    FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 6) DESC, neighbor_id) AS rn FROM pairs)
SELECT vec_id, CAST(rn AS INTEGER) AS rank, neighbor_id, similarity FROM r WHERE rn <= 3"""
