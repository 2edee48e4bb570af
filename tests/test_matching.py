"""Products in other stores, against SQL; similar sets, against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from shoplens.operators.set_similarity import similar_sets
from shoplens.plans import matching
from shoplens.plans import matching_sql as sql
from shoplens.sources.tables import SourceTables
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_store_prices(spark, sf001, odd, duck001, duck_odd, folder):
    t, con = SourceTables(spark, sf001 if folder == "sf0.01" else odd), duck001 if folder == "sf0.01" else duck_odd
    lines = t.purchase_lines.union(t.purchase_lines).repartition(5)
    assert assert_same(matching.cross_store_prices(t.products, lines, t.purchases), con, sql.CROSS_STORE_PRICES_SQL) > 10


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets(spark, percent):
    draw = random.Random(percent)
    groups = [draw.sample(range(60), draw.choice([1, 2, 5, 10, 30])) for _ in range(12)]
    sets = {i: {*draw.choice(groups), *draw.sample(range(60), draw.choice([0, 0, 1, 2]))} for i in range(150)}
    want = {(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * percent}
    given = spark.createDataFrame([(i, list(members)) for i, members in sets.items()] + [(900, []), (901, [])], "id long, members array<long>")
    found = [tuple(r) for r in similar_sets(given, "id", "members", percent).collect()]
    assert len(want) > 20 and sorted(found) == sorted(want)


def test_sets_of_all_sizes_meet(spark):
    draw = random.Random(1)
    sets = {}
    for size in [*range(1, 40), 60, 61, 75, 76, 100, 125]:
        for _ in range(3):
            base = draw.sample(range(400), size)
            sets |= {len(sets) + i: {*base[: len(base) - i * size // 10], *range(1000, 1000 + i * size // 20)} for i in range(3)}
    want = {(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * 80}
    found = similar_sets(spark.createDataFrame([(i, list(members)) for i, members in sets.items()], "id long, members array<long>"), "id", "members")
    assert len(want) > 100 and sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_only_similar_sets_leave_the_join(spark):
    """Pairs that merely have a frequent member in common are far more than the similar ones, so they must not be shuffled."""
    given = spark.createDataFrame([(i, [i, i + 1, 99]) for i in range(20)], "id long, members array<long>")
    plan = similar_sets(given, "id", "members")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 1 and "array_intersect" in joins[0]
