"""DuckDB SQL for the models of :mod:`shoplens.plans.baskets` over the raw tables."""

from __future__ import annotations

from shoplens.plans.ledger_sql import LEDGER_CTES

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH {LEDGER_CTES},
baskets AS (SELECT DISTINCT purchase_id, product_key FROM tx WHERE product_key IS NOT NULL),
counts AS (SELECT product_key, count(*) AS n FROM baskets GROUP BY product_key),
pairs AS (
    SELECT a.product_key AS key_a, b.product_key AS key_b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.purchase_id = b.purchase_id AND a.product_key < b.product_key
    GROUP BY ALL HAVING count(*) >= 2)
SELECT key_a, key_b, pairs.n AS purchases_together, a.n AS purchases_a, b.n AS purchases_b,
       pairs.n * (SELECT count(DISTINCT purchase_id) FROM baskets)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.product_key = key_a JOIN counts b ON b.product_key = key_b"""

PRICE_CHANGE_EVENTS_SQL = f"""
WITH {LEDGER_CTES},
days AS (
    SELECT product_key, CAST(timezone('Asia/Tokyo', purchased_at) AS DATE) AS day, min(up) AS price
    FROM tx JOIN purchases USING (purchase_id)
    WHERE product_key IS NOT NULL AND purchased_at IS NOT NULL AND up IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, lag(day) OVER w AS previous_day, lag(price) OVER w AS previous_price
    FROM days WINDOW w AS (PARTITION BY product_key ORDER BY day))
SELECT product_key, day, price, previous_day, previous_price FROM compared WHERE price <> previous_price"""
