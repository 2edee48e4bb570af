"""Source checks as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

from shoplens.plans.checks import PROFILED_TABLES, RELATIONSHIPS
from shoplens.plans.ledger_sql import AGE_BANDS_SQL, CATEGORY_LEVELS_SQL, parse_sql


def _profile(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
FROM {table}"""


SOURCE_KEY_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t, k) for t, k in PROFILED_TABLES)


def _orphans(child: str, col: str, parent: str, field: str) -> str:
    cond = f"c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})"
    return f"""SELECT '{child}.{col}->{parent}.{field}' AS relationship,
       count(*) FILTER (WHERE c.{col} IS NULL) AS null_refs,
       count(*) FILTER (WHERE {cond}) AS orphan_rows,
       count(DISTINCT c.{col}) FILTER (WHERE {cond}) AS orphan_keys
FROM {child} c"""


SOURCE_RELATIONSHIP_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans(*r) for r in RELATIONSHIPS)

ORPHAN_PURCHASE_LINES_SQL = """
SELECT l.* FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.purchase_id = l.purchase_id)"""

UNCATEGORIZED_LINES_SQL = f"""
WITH {CATEGORY_LEVELS_SQL}
SELECT l.purchase_item_id, l.item_id, p.category_id,
       CASE WHEN p.item_id IS NULL THEN 'unknown_item'
            WHEN c.category_id IS NULL THEN 'no_category' ELSE 'no_level_1' END AS reason
FROM purchase_lines l
JOIN purchases pu ON l.purchase_id = pu.purchase_id
LEFT JOIN products p ON l.item_id = p.item_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN lvl ON p.category_id = lvl.category_id
WHERE lvl.category_level_1 IS NULL"""

LINE_PARSE_FAILURES_SQL = f"""
SELECT purchase_item_id, unit_price, amount,
       unit_price IS NOT NULL AND {parse_sql('unit_price')} IS NULL AS bad_price,
       amount IS NOT NULL AND {parse_sql('amount')} IS NULL AS bad_amount
FROM purchase_lines
WHERE (unit_price IS NOT NULL AND {parse_sql('unit_price')} IS NULL)
   OR (amount IS NOT NULL AND {parse_sql('amount')} IS NULL)"""

TOTAL_PRICE_MISMATCHES_SQL = f"""
WITH p AS (SELECT purchase_item_id, {parse_sql('unit_price')} AS unit_price, {parse_sql('amount')} AS amount,
                  {parse_sql('total_price')} AS source_total FROM purchase_lines),
q AS (SELECT *, CAST(unit_price * amount AS DECIMAL(38,0)) AS recomputed_total FROM p)
SELECT purchase_item_id, unit_price, amount, source_total, recomputed_total,
       CAST(source_total - recomputed_total AS DECIMAL(38,0)) AS difference
FROM q WHERE source_total IS NOT NULL AND recomputed_total IS NOT NULL AND source_total <> recomputed_total"""

BUYER_AGE_CATEGORY_MISMATCHES_SQL = f"""
WITH {AGE_BANDS_SQL}, b AS (SELECT *, {parse_sql('age')} AS age_value FROM buyers)
SELECT b.user_id, b.age, b.age_category AS source_category, bands.gene AS computed_category
FROM b JOIN bands ON b.age_value BETWEEN bands.lo AND bands.hi
WHERE b.age_category IS NOT NULL AND b.age_category <> bands.gene"""

DUPLICATE_PURCHASE_LINES_SQL = """
SELECT purchase_item_id, count(*) AS copies,
       count(DISTINCT (purchase_id, item_id, unit_price, amount, total_price)) = 1 AS identical
FROM purchase_lines GROUP BY 1 HAVING count(*) > 1"""
