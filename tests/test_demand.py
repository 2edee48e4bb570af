"""Price elasticity and demand forecasts, against SQL, plain versions and made-up lines."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

from shoplens import jobs
from shoplens.plans import demand
from shoplens.plans import demand_sql as sql
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import SourceTables
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elasticity_against_sql(spark, sf001, odd, duck001, duck_odd, folder):
    source, con = (sf001, duck001) if folder == "sf0.01" else (odd, duck_odd)
    assert assert_same(jobs.price_elasticity(spark, source), con, sql.PRICE_ELASTICITY_SQL, digits=4) > 5


def test_elasticity_of_one_product(spark):
    # Made-up sales: twice the units at half the price; the second category has one price only.
    at = [datetime(2024, 5, day, 3, tzinfo=timezone.utc) for day in (1, 2)]
    rows = [("food", "rice", at[0], 200, 2, 400), ("food", "rice", at[1], 100, 4, 400), ("toys", "ball", at[0], 3, 1, 3), ("toys", "ball", at[1], 3, 7, 21)]
    ledger = spark.createDataFrame(rows, "category_level_1 string, product_key string, purchased_at timestamp, unit_price long, amount long, total_price long")
    found = {r[0]: tuple(r)[1:] for r in demand.price_elasticity(ledger).collect()}
    assert found == {"food": (-1.0, 1, 2), "toys": (None, 1, 2)}


def test_forecast_error(spark, sf001, duck001):
    t = SourceTables(spark, sf001)
    rows = demand.demand_forecast(t.purchase_lines, t.purchases, t.products).collect()
    sold = defaultdict(int)
    for key, month, units in duck001.sql(sql.MONTHLY_UNITS_SQL).fetchall():
        sold[key, month.year * 12 + month.month - 1] += int(units)
    months = sorted({month for _, month in sold})
    first, latest = months[0], months[-1]
    start = {}
    for key, month in sold:
        start[key] = min(start.get(key, month), month)
    number = lambda r: r.month.year * 12 + r.month.month - 1
    want = {(key, m): sold.get((key, m), 0) if m == latest else None for key, begin in start.items() for m in (latest, latest + 1) if begin < m}
    assert {(r.product_key, number(r)): r.sold for r in rows} == want and len(rows) == len(want)
    ours = {r.product_key: r.forecast for r in rows if number(r) == latest}
    units = lambda key, m: sold.get((key, m), 0)
    plain = [
        lambda key: units(key, latest - 1),
        lambda key: units(key, latest - 12),
        lambda key: sum(units(key, m) for m in range(first, latest)) / (latest - first),
    ]
    error = lambda guess: sum((guess(key) - units(key, latest)) ** 2 for key in ours)
    assert len(ours) > 1000 and error(ours.get) <= 1.1 * min(map(error, plain))


def made_up(spark, sales):
    """Tables with one product and lines of (year, month, amount text)."""
    times = [datetime(year, month, 10, tzinfo=timezone.utc).astimezone() for year, month, _ in sales]
    lines = spark.createDataFrame([(i, i, 1, "5", amount, None) for i, (*_, amount) in enumerate(sales)], SCHEMAS["purchase_lines"])
    purchases = spark.createDataFrame([(i, None, at, 1, None) for i, at in enumerate(times)], SCHEMAS["purchases"])
    return lines, purchases, spark.createDataFrame([(1, "rice", None, 1, 1)], SCHEMAS["products"])


def test_forecast_follows_the_seasons(spark):
    # Made-up sales that only rise in each May.
    sales = [(2021 + n // 12, n % 12 + 1, "90" if n % 12 == 4 else "2") for n in range(40)]
    found = {r.month: (r.forecast, r.sold) for r in demand.demand_forecast(*made_up(spark, sales)).collect()}
    assert found == {date(2024, 4, 1): (2.0, 2), date(2024, 5, 1): (90.0, None)}


def test_forecast_from_little(spark):
    one = demand.demand_forecast(*made_up(spark, [(2024, 12, "3"), (2024, 12, "n/a")])).collect()
    assert [tuple(r) for r in one] == [("rice", date(2025, 1, 1), 3.0, None)]
    assert demand.demand_forecast(*made_up(spark, [(2024, 12, "n/a")])).count() == 0
