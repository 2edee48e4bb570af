"""DuckDB SQL for the models of :mod:`shoplens.plans.matching` over the raw tables."""

from __future__ import annotations

from shoplens.plans.ledger_sql import LEDGER_CTES, canonical_name_sql

CROSS_STORE_PRICES_SQL = f"""
WITH {LEDGER_CTES},
last AS (
    SELECT item_id, up AS price, rank() OVER (PARTITION BY item_id ORDER BY purchased_at DESC) AS place
    FROM pl JOIN purchases USING (purchase_id) WHERE purchased_at IS NOT NULL AND up IS NOT NULL),
prices AS (SELECT item_id, min(price) AS price FROM last WHERE place = 1 GROUP BY item_id),
offers AS (
    SELECT item_id, store_id, price, {canonical_name_sql('item_name')} AS name
    FROM products JOIN prices USING (item_id) WHERE store_id IS NOT NULL),
runs AS (
    SELECT DISTINCT name, substr(name, i::BIGINT, 3) AS run
    FROM (SELECT DISTINCT name FROM offers), generate_series(1, length(name) - 2) AS s(i)),
sizes AS (SELECT name, count(*) AS n FROM runs GROUP BY name),
common AS (SELECT a.name AS a, b.name AS b, count(*) AS n FROM runs a JOIN runs b USING (run) GROUP BY ALL),
near AS (
    SELECT a, b FROM common JOIN sizes x ON x.name = a JOIN sizes y ON y.name = b
    WHERE common.n * 5 >= (x.n + y.n - common.n) * 4)
SELECT o.item_id, o.price, count(*) AS matches,
       arg_min(p.item_id, (p.price, p.item_id)) AS cheapest_item_id, min(p.price) AS cheapest_price
FROM offers o JOIN near ON o.name = a JOIN offers p ON p.name = b AND p.store_id <> o.store_id
GROUP BY o.item_id, o.price"""
