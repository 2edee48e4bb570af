"""The purchase ledger and its parts against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import ledger
from shoplens.sources.tables import SourceTables
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001, odd, duck001, duck_odd):
    if request.param == "sf0.01":
        return SourceTables(spark, sf001), duck001
    return SourceTables(spark, odd), duck_odd


def test_golden_ledger_rows(spark):
    """Hand-derived rows covering the ledger's edge cases (all made up for the test)."""
    import datetime as dt
    from decimal import Decimal as D

    t = SourceTables(
        spark,
        "unused",
        {
            "categories": spark.createDataFrame(
                [(1, "食品", 1, None), (2, "飲料", 2, 1), (3, "茶", 3, 2), (4, "緑茶", 4, 3), (5, "煎茶", 5, 4)],
                "category_id bigint, category_name string, category_level int, parent_category_id bigint",
            ),
            "stores": spark.createDataFrame([(1, "s1", 1)], "store_id bigint, store_name string, ec_site_id bigint"),
            "ec_sites": spark.createDataFrame([(1, "site1")], "ec_site_id bigint, ec_site_name string"),
            "state_regions": spark.createDataFrame([("東京都", "関東")], "todofukenn string, region_name string"),
            "buyers": spark.createDataFrame(
                [(1, None, "29", None, " 東京都 ", None, None, None), (2, None, "unknown", None, "海外", None, None, None)],
                "user_id bigint, gender_name string, age string, age_category string, state_name string,"
                " marriage_status string, profession_name string, occupation_name string",
            ),
            "purchases": spark.createDataFrame(
                [(100, "m", dt.datetime(2024, 1, 1), 1, None), (101, "m", dt.datetime(2024, 1, 2), 2, None),
                 (102, "m", dt.datetime(2024, 1, 3), 9, None)],
                "purchase_id bigint, message_id string, purchased_at timestamp, user_id bigint,"
                " destination_postal_code string",
            ),
            "products": spark.createDataFrame(
                [
                    (10, "【送料無料】緑茶　（500g）", "https://s.example/a?x=1", 1, 4),
                    (11, "緑茶 セール", "https://s.example/a#top", 1, 4),
                    (12, "緑茶 特上", "https://s.example/a?x=1", 1, 5),
                    (13, "Coffee (2 pack)", None, 99, 2),
                    (14, "COFFEE", None, 1, 1),
                    (15, "Water", None, 1, 2),
                ],
                "item_id bigint, item_name string, item_url string, store_id bigint, category_id bigint",
            ),
            "purchase_lines": spark.createDataFrame(
                [
                    (1, 100, 10, "1000", "1", None),
                    (2, 100, 11, "800", "2", None),
                    (3, 101, 12, "1200", "1", None),
                    (4, 101, 13, "499.5", "1", None),
                    (5, 102, 14, "300", "3", None),
                    (6, 100, 10, "n/a", "1", None),
                    (7, 999, 10, "9000", "1", None),
                    (8, 100, 11, "800", "-1", None),
                    (9, 100, 15, "100", "1", None),
                ],
                "purchase_item_id bigint, purchase_id bigint, item_id bigint, unit_price string, amount string,"
                " total_price string",
            ),
        },
    )
    rows = {r.id: r for r in ledger.purchase_ledger(t).collect()}
    assert set(rows) == {1, 2, 4, 5, 6, 8, 9}
    expect = {1: (D(1000), False, D(200)), 2: (D(1600), True, D(800)), 4: (D(500), True, D(0)),
              5: (D(900), True, D(600)), 6: (None, False, None), 8: (D(-800), True, D(0)), 9: (D(100), False, D(0))}
    for i, (total, flag, disc) in expect.items():
        assert (rows[i].total_price, rows[i].is_discount, rows[i].discount_amount) == (total, flag, disc), i
    r1 = rows[1]
    assert (r1.region_name, r1.age_category, r1.age_decade) == ("関東", "20代", D(20))
    assert (r1.category_level_1, r1.category_level_4) == ("食品", "緑茶")
    r4 = rows[4]
    assert r4.store_name is None and r4.ec_site_name is None and r4.category_level_3 is None
    assert rows[5].user_id_hash is None and rows[2].user_id_hash == 1
