"""Ledger reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import ledger, reports
from shoplens.plans import reports_sql as sql
from shoplens.sources.tables import SourceTables
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001, odd, duck001, duck_odd):
    t = SourceTables(spark, sf001 if request.param == "sf0.01" else odd)
    con = duck001 if request.param == "sf0.01" else duck_odd
    lines = ledger.ledger_lines(t).cache()
    yield t, lines, lines.select(*ledger.LEDGER_COLUMNS), con
    lines.unpersist()


@pytest.mark.parametrize(
    "fn,query",
    [
        (reports.monthly_ledger_sales, sql.MONTHLY_LEDGER_SALES_SQL),
        (reports.category_sales, sql.CATEGORY_SALES_SQL),
        (reports.region_age_sales, sql.REGION_AGE_SALES_SQL),
        (reports.site_store_sales, sql.SITE_STORE_SALES_SQL),
        (reports.discount_share_by_category, sql.DISCOUNT_SHARE_BY_CATEGORY_SQL),
        (reports.discount_signal_agreement, sql.DISCOUNT_SIGNAL_AGREEMENT_SQL),
        (reports.top_discounted_product_keys, sql.TOP_DISCOUNTED_PRODUCT_KEYS_SQL),
        (reports.top_products_per_category, sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
        (reports.buyer_purchase_summary, sql.BUYER_PURCHASE_SUMMARY_SQL),
        (reports.ledger_duplicate_ids, sql.LEDGER_DUPLICATE_IDS_SQL),
    ],
)
def test_ledger_report(case, fn, query):
    _, _, led, con = case
    assert_same(fn(led), con, query)


def test_ledger_data_tests(case):
    t, _, led, con = case
    df = reports.ledger_data_tests(led, t.purchase_lines)
    assert_same(df, con, sql.LEDGER_DATA_TESTS_SQL)
    rows = {r.test_name: r for r in df.collect()}
    assert set(rows) == {
        "not_null_id",
        "unique_id",
        "relationship_id",
        "accepted_values_is_discount",
        "no_null_category_level_1",
    }


def test_discount_keyword_hits(case):
    t, _, led, con = case
    df = reports.discount_keyword_hits(t.products, led)
    assert df.count() == 10
    assert_same(df, con, sql.DISCOUNT_KEYWORD_HITS_SQL)


def test_data_tests_catch_damaged_rows(spark):
    # A made-up damaged ledger: a NULL id, a repeated id, an id with no line,
    # an unexpected flag value and a missing top-level category.
    led = spark.createDataFrame(
        [(1, "a", True), (1, "a", True), (2, None, False), (None, "b", True), (9, "c", None)],
        "id bigint, category_level_1 string, is_discount boolean",
    )
    parents = spark.createDataFrame([(1,), (2,)], "purchase_item_id bigint")
    got = {r.test_name: (r.failures, r.passed) for r in reports.ledger_data_tests(led, parents).collect()}
    assert got == {
        "not_null_id": (1, False),
        "unique_id": (1, False),
        "relationship_id": (1, False),
        "accepted_values_is_discount": (0, True),
        "no_null_category_level_1": (1, False),
    }


REPORTS = {
    "monthly_ledger_sales": sql.MONTHLY_LEDGER_SALES_SQL,
    "category_sales": sql.CATEGORY_SALES_SQL,
    "site_store_sales": sql.SITE_STORE_SALES_SQL,
    "discount_share_by_category": sql.DISCOUNT_SHARE_BY_CATEGORY_SQL,
    "top_products_per_category": sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "discount_keyword_hits": sql.DISCOUNT_KEYWORD_HITS_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_that_skip_joins(spark, odd, duck_odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck_odd, REPORTS[name])


def test_reports_read_only_what_they_show(spark, sf001):
    files = {path.rsplit("/", 1)[-1] for path in jobs.discount_share_by_category(spark, sf001).inputFiles()}
    assert files == {"purchase_lines.parquet", "purchases.parquet", "products.parquet", "categories.parquet"}
