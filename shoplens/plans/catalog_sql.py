"""Catalogue models as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

from shoplens.plans.ledger_sql import canonical_name_sql, canonical_url_sql

LATEST_NAME_PER_URL_SQL = """
WITH r AS (SELECT item_url, item_name, item_id,
                  row_number() OVER (PARTITION BY item_url ORDER BY item_id DESC) AS rn,
                  count(*) OVER (PARTITION BY item_url) AS n
           FROM products WHERE item_url IS NOT NULL)
SELECT item_url, item_name AS correct_name, item_id AS newest_item_id, n AS listings FROM r WHERE rn = 1"""

LATEST_ITEM_NAMES_SQL = f"""
WITH w AS ({LATEST_NAME_PER_URL_SQL})
SELECT p.item_id, w.correct_name AS item_name, p.item_url, p.store_id, p.category_id
FROM products p LEFT JOIN w ON p.item_url = w.item_url"""

RENAMED_PRODUCT_PAGES_SQL = """
WITH r AS (SELECT item_url, item_name, item_id,
                  row_number() OVER (PARTITION BY item_url ORDER BY item_id DESC) AS rn
           FROM products WHERE item_url IS NOT NULL),
g AS (SELECT item_url, count(*) AS listings,
             count(DISTINCT coalesce(item_name, chr(1) || 'null')) AS names
      FROM products WHERE item_url IS NOT NULL GROUP BY 1)
SELECT g.item_url, g.listings, g.names, r.item_id AS newest_item_id, r.item_name AS newest_name
FROM g JOIN r ON g.item_url = r.item_url AND r.rn = 1
WHERE g.listings >= 2 AND g.names >= 2"""

CAPTION_LISTING_MISMATCHES_SQL = """
SELECT c.item_id, c.item_url AS caption_url, p.item_url AS listing_url,
       CASE WHEN p.item_id IS NULL THEN 'unknown_item' ELSE 'url_differs' END AS issue
FROM product_captions c LEFT JOIN products p ON c.item_id = p.item_id
WHERE p.item_id IS NULL OR c.item_url IS DISTINCT FROM p.item_url"""

PRODUCT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
tok AS (
    SELECT item_id, 'u:' || {canonical_url_sql('item_url')} AS token FROM products
    WHERE {canonical_url_sql('item_url')} IS NOT NULL
    UNION
    SELECT item_id, 'n:' || {canonical_name_sql('item_name')} FROM products
    WHERE {canonical_name_sql('item_name')} IS NOT NULL AND {canonical_name_sql('item_name')} <> ''),
adj AS (SELECT a.item_id AS src, b.item_id AS dst FROM tok a JOIN tok b ON a.token = b.token),
reach(item_id, other) AS (
    SELECT item_id, item_id FROM products
    UNION
    SELECT r.item_id, adj.dst FROM reach r JOIN adj ON adj.src = r.other),
grp AS (SELECT item_id, min(other) AS group_id FROM reach GROUP BY 1)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp"""
