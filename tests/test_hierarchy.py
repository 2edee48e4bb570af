"""Category walks of any depth against recursive DuckDB SQL and small made-up trees."""

from __future__ import annotations

import pytest

from shoplens.operators.hierarchy import ancestor_walks, full_paths, tree_anomalies
from shoplens.plans import hierarchy_sql, ledger, reports
from shoplens.sources.tables import SourceTables
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001, odd, duck001, duck_odd):
    t = SourceTables(spark, sf001 if request.param == "sf0.01" else odd)
    return t, duck001 if request.param == "sf0.01" else duck_odd


def test_full_paths(case):
    t, con = case
    assert_same(full_paths(t.categories), con, hierarchy_sql.CATEGORY_FULL_PATHS_SQL)


def test_tree_anomalies(case):
    t, con = case
    assert_same(tree_anomalies(t.categories), con, hierarchy_sql.CATEGORY_TREE_ANOMALIES_SQL)


def test_subtree_sales(case):
    t, con = case
    df = reports.category_subtree_sales(ledger.ledger_lines(t), t.categories)
    assert df.count() == t.categories.count()
    assert_same(df, con, hierarchy_sql.CATEGORY_SUBTREE_SALES_SQL)


def test_walk_ends(spark):
    # A made-up forest: a chain of depth 40, a two-node cycle with a tail,
    # a self-loop and a node whose parent does not exist.
    rows = [(1, "n1", 1, None)] + [(i, f"n{i}", i, i - 1) for i in range(2, 41)]
    rows += [(100, "a", 1, 101), (101, "b", 2, 100), (102, "tail", 3, 101), (200, "self", 1, 200), (300, "lost", 2, 999)]
    cats = spark.createDataFrame(rows, "category_id bigint, category_name string, category_level int, parent_category_id bigint")
    got = {r.category_id: r for r in full_paths(cats).collect()}
    assert got[40].depth == 40 and got[40].top_id == 1 and got[40].ends_by == "root"
    assert got[40].path.startswith("n1 > n2 > ") and got[40].path.endswith("n39 > n40")
    assert (got[102].depth, got[102].top_id, got[102].ends_by, got[102].path) == (3, 100, "cycle", "a > b > tail")
    assert (got[200].depth, got[200].ends_by, got[200].path) == (1, "cycle", "self")
    assert (got[300].depth, got[300].ends_by) == (1, "missing_parent")
    walks = {r.category_id: r.on_cycle for r in ancestor_walks(cats).collect()}
    assert walks[100] and walks[101] and walks[200] and not walks[102] and not walks[40]
    problems = {r.category_id: r.problems for r in tree_anomalies(cats).collect()}
    assert problems[300] == ["missing_parent"]
    assert 102 not in problems
    assert problems[100] == ["level_mismatch", "cycle"]
    assert problems[101] == ["cycle"]
    assert problems[200] == ["level_mismatch", "cycle"]
    assert all(n not in problems for n in (1, 2, 3, 4))
    assert problems[5] == ["too_deep"] and problems[40] == ["too_deep"]


def test_category_revenue_by_depth(case):
    t, con = case
    df = reports.category_revenue_by_depth(ledger.ledger_lines(t), t.categories)
    assert_same(df, con, hierarchy_sql.CATEGORY_REVENUE_BY_DEPTH_SQL)
