"""Ledger reports as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

from shoplens.plans.ledger_sql import (
    KEYWORDS_SQL,
    LEDGER_CTES,
    canonical_name_sql,
    canonical_url_sql,
    month_sql,
)

_KEY = f"coalesce({canonical_url_sql('item_url')}, {canonical_name_sql('item_name')})"
_ASCII_LOWER = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LEDGER_DATA_TESTS_SQL = f"""
WITH {LEDGER_CTES}
SELECT 'not_null_id' AS test_name, (SELECT count(*) FROM ledger WHERE id IS NULL) AS failures
UNION ALL SELECT 'unique_id', (SELECT count(*) FROM (SELECT id FROM ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'relationship_id', (SELECT count(*) FROM ledger l WHERE l.id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM purchase_lines p WHERE p.purchase_item_id = l.id))
UNION ALL SELECT 'accepted_values_is_discount', (SELECT count(*) FROM ledger WHERE is_discount IS NOT NULL AND is_discount NOT IN (true, false))
UNION ALL SELECT 'no_null_category_level_1', (SELECT count(*) FROM ledger WHERE category_level_1 IS NULL)"""

LEDGER_DATA_TESTS_SQL = f"SELECT test_name, failures, failures = 0 AS passed FROM ({LEDGER_DATA_TESTS_SQL})"

LEDGER_DUPLICATE_IDS_SQL = f"""
WITH {LEDGER_CTES}
SELECT id, count(*) AS rows FROM ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

MONTHLY_LEDGER_SALES_SQL = f"""
WITH {LEDGER_CTES}
SELECT {month_sql('purchased_at')} AS month, count(*) AS lines, sum(amount) AS units,
       sum(total_price) AS revenue, count(*) FILTER (WHERE is_discount) AS discount_lines,
       sum(discount_amount) AS discount_total
FROM ledger GROUP BY 1"""

CATEGORY_SALES_SQL = f"""
WITH {LEDGER_CTES}
SELECT category_level_1, category_level_2, count(*) AS lines, sum(total_price) AS revenue,
       count(DISTINCT user_id_hash) AS buyers
FROM ledger GROUP BY 1, 2"""

REGION_AGE_SALES_SQL = f"""
WITH {LEDGER_CTES}
SELECT region_name, age_category, count(*) AS lines, sum(total_price) AS revenue,
       count(DISTINCT user_id_hash) AS buyers, sum(discount_amount) AS discount_total
FROM ledger GROUP BY 1, 2"""

SITE_STORE_SALES_SQL = f"""
WITH {LEDGER_CTES}
SELECT ec_site_name, store_name, count(*) AS lines, sum(total_price) AS revenue,
       sum(discount_amount) AS discount_total
FROM ledger GROUP BY 1, 2"""

DISCOUNT_SHARE_BY_CATEGORY_SQL = f"""
WITH {LEDGER_CTES}
SELECT category_level_1, count(*) AS lines, count(*) FILTER (WHERE is_discount) AS discount_lines,
       CAST(count(*) FILTER (WHERE is_discount) AS DOUBLE) / count(*) AS discount_share
FROM ledger GROUP BY 1"""

DISCOUNT_SIGNAL_AGREEMENT_SQL = f"""
WITH {LEDGER_CTES}
SELECT is_discount,
       CASE WHEN discount_amount > 0 THEN 'gap' WHEN discount_amount = 0 THEN 'none' ELSE 'unknown' END AS price_signal,
       count(*) AS lines, sum(discount_amount) AS discount_total
FROM ledger GROUP BY 1, 2"""

TOP_DISCOUNTED_PRODUCT_KEYS_SQL = f"""
WITH {LEDGER_CTES},
g AS (SELECT {_KEY} AS product_key, sum(discount_amount) AS discount_total, count(*) AS lines
      FROM ledger GROUP BY 1 HAVING sum(discount_amount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY discount_total DESC, product_key ASC NULLS LAST) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, product_key, discount_total, lines FROM r WHERE rn <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {LEDGER_CTES},
g AS (SELECT category_level_1, {_KEY} AS product_key, sum(total_price) AS revenue, count(*) AS lines
      FROM ledger GROUP BY 1, 2 HAVING sum(total_price) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_level_1
                                   ORDER BY revenue DESC, product_key ASC NULLS LAST) AS rn FROM g)
SELECT category_level_1, CAST(rn AS INTEGER) AS rank, product_key, revenue, lines FROM r WHERE rn <= 3"""

BUYER_PURCHASE_SUMMARY_SQL = f"""
WITH {LEDGER_CTES}
SELECT user_id_hash, count(DISTINCT purchased_id) AS purchases, count(*) AS lines,
       sum(total_price) AS revenue, min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM ledger WHERE user_id_hash IS NOT NULL GROUP BY 1"""

DISCOUNT_KEYWORD_HITS_SQL = f"""
WITH {LEDGER_CTES},
kw AS (SELECT unnest({KEYWORDS_SQL}) AS keyword),
names AS (SELECT item_name, {_ASCII_LOWER.format(x='item_name')} AS folded FROM products),
hits AS (SELECT n.folded, len(list_filter({KEYWORDS_SQL}, lambda k: contains(n.folded, k))) AS nhits FROM names n)
SELECT kw.keyword,
       (SELECT count(*) FROM names WHERE contains(folded, kw.keyword)) AS listings,
       (SELECT count(*) FROM ledger WHERE contains({_ASCII_LOWER.format(x='item_name')}, kw.keyword)) AS ledger_lines,
       (SELECT count(*) FROM hits WHERE contains(folded, kw.keyword) AND nhits = 1) AS only_keyword_listings
FROM kw"""
