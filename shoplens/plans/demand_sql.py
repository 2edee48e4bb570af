"""DuckDB SQL for the models of :mod:`shoplens.plans.demand` over the raw tables."""

from __future__ import annotations

from shoplens.plans.ledger_sql import LEDGER_CTES, month_sql

PRICE_ELASTICITY_SQL = f"""
WITH {LEDGER_CTES},
days AS (
    SELECT category_level_1, product_key, CAST(timezone('Asia/Tokyo', purchased_at) AS DATE) AS day,
           ln(sum(amount)::DOUBLE) AS y, ln(sum(total_price)::DOUBLE / sum(amount)::DOUBLE) AS x
    FROM ledger_wide
    WHERE purchased_at IS NOT NULL AND unit_price > 0 AND amount > 0 AND product_key IS NOT NULL GROUP BY ALL),
means AS (SELECT category_level_1, product_key, avg(x) AS mx, avg(y) AS my FROM days GROUP BY ALL)
SELECT category_level_1,
       CASE WHEN sum((x - mx) ** 2) > 1e-12 THEN round(sum((x - mx) * (y - my)) / sum((x - mx) ** 2), 6) END AS elasticity,
       count(DISTINCT product_key) AS products, count(*) AS product_days
FROM days JOIN means USING (category_level_1, product_key) GROUP BY category_level_1"""

# Units per product key and month with any line, the input of the forecasts.
MONTHLY_UNITS_SQL = f"""
WITH {LEDGER_CTES}
SELECT product_key, {month_sql('purchased_at')} AS month, sum(am) AS units
FROM tx JOIN purchases USING (purchase_id)
WHERE product_key IS NOT NULL AND purchased_at IS NOT NULL AND am IS NOT NULL GROUP BY ALL"""
