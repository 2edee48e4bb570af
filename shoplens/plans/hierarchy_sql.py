"""Unbounded category-tree models as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

from shoplens.plans.ledger_sql import LEDGER_CTES

WALK_CTES = """
walk(start, cur, ids) AS (
    SELECT category_id, category_id, [category_id] FROM categories
    UNION ALL
    SELECT w.start, c.parent_category_id, list_append(w.ids, c.parent_category_id)
    FROM walk w JOIN categories c ON c.category_id = w.cur
    WHERE c.parent_category_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.parent_category_id)
      AND NOT list_contains(w.ids, c.parent_category_id)),
final AS (SELECT start, arg_max(ids, len(ids)) AS ids FROM walk GROUP BY start),
ended AS (
    SELECT f.start, f.ids, c.parent_category_id AS last_parent,
           CASE WHEN c.parent_category_id IS NULL THEN 'root'
                WHEN NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.parent_category_id)
                THEN 'missing_parent' ELSE 'cycle' END AS ends_by
    FROM final f JOIN categories c ON c.category_id = f.ids[len(f.ids)])"""

CATEGORY_FULL_PATHS_SQL = f"""
WITH RECURSIVE {WALK_CTES},
steps AS (SELECT e.start, u.pos, u.id FROM ended e, unnest(e.ids) WITH ORDINALITY AS u(id, pos)),
named AS (SELECT s.start, string_agg(c.category_name, ' > ' ORDER BY s.pos DESC) AS path
          FROM steps s JOIN categories c ON c.category_id = s.id GROUP BY s.start)
SELECT e.start AS category_id, CAST(len(e.ids) AS INTEGER) AS depth, e.ids[len(e.ids)] AS top_id,
       e.ends_by, n.path
FROM ended e JOIN named n ON n.start = e.start"""

CATEGORY_TREE_ANOMALIES_SQL = f"""
WITH RECURSIVE {WALK_CTES},
flags AS (
    SELECT c.category_id,
           [CASE WHEN c.parent_category_id IS NOT NULL AND p.category_id IS NULL THEN 'missing_parent' END,
            CASE WHEN c.category_level IS NULL THEN 'null_level' END,
            CASE WHEN (p.category_id IS NOT NULL AND c.category_level IS NOT NULL AND p.category_level IS NOT NULL
                       AND c.category_level <> p.category_level + 1)
                   OR (c.parent_category_id IS NULL AND c.category_level IS NOT NULL AND c.category_level <> 1)
                 THEN 'level_mismatch' END,
            CASE WHEN e.last_parent = c.category_id THEN 'cycle' END,
            CASE WHEN c.category_level > 4 THEN 'too_deep' END] AS raw
    FROM categories c
    LEFT JOIN categories p ON c.parent_category_id = p.category_id
    LEFT JOIN ended e ON e.start = c.category_id)
SELECT category_id, list_filter(raw, lambda x: x IS NOT NULL) AS problems FROM flags
WHERE len(list_filter(raw, lambda x: x IS NOT NULL)) > 0"""

CATEGORY_SUBTREE_SALES_SQL = f"""
WITH RECURSIVE {LEDGER_CTES}, {WALK_CTES},
pairs AS (SELECT DISTINCT f.start AS category_id, u.id AS ancestor_id FROM final f, unnest(f.ids) AS u(id)),
per AS (SELECT category_id, count(*) AS n, sum(total_price) AS rev FROM ledger_wide GROUP BY 1),
rolled AS (SELECT p.ancestor_id, sum(per.n) AS lines, sum(per.rev) AS revenue
           FROM per JOIN pairs p ON p.category_id = per.category_id GROUP BY 1)
SELECT c.category_id, coalesce(r.lines, 0) AS lines, CAST(r.revenue AS DECIMAL(38,0)) AS revenue
FROM categories c LEFT JOIN rolled r ON r.ancestor_id = c.category_id"""

CATEGORY_REVENUE_BY_DEPTH_SQL = f"""
WITH RECURSIVE {LEDGER_CTES}, {WALK_CTES}
SELECT CAST(len(e.ids) AS INTEGER) AS depth, e.ends_by, count(*) AS lines,
       CAST(sum(l.total_price) AS DECIMAL(38,0)) AS revenue
FROM ledger_wide l LEFT JOIN ended e ON e.start = l.category_id
GROUP BY 1, 2"""
