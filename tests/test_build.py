"""The full build writes every model, and the stored ledger equals the batch ledger."""

from __future__ import annotations

from collections import Counter

from shoplens.plans import ledger
from shoplens.plans.build import build_all
from shoplens.sources import snapshots
from shoplens.sources.lookups import age_bands_from_csv
from shoplens.sources.tables import SourceTables, catalog_tables
from tests.conftest import scale_dir
from tests.compare import spark_rows


def test_full_build(spark):
    tables = SourceTables(spark, scale_dir("sf0.001"))
    summary = {r.table_name: r for r in build_all(tables, lambda n: f"build_test/{n}").collect()}
    for model in ("purchase_ledger", "ledger_data_tests", "monthly_order_sales", "embedded_items", "answers"):
        assert model in summary and summary[model].rows > 0
    stored = snapshots.read_published(spark, "build_test/purchase_ledger")
    assert Counter(spark_rows(stored)) == Counter(spark_rows(ledger.purchase_ledger(tables)))
    assert summary["answers"].rows == tables.shopper_questions.count()


def test_catalog_tables_and_other_age_bands(spark, sf001, tmp_path):
    source = SourceTables(spark, sf001)
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_raw")
    for name in ("purchase_lines", "purchases", "buyers", "products", "stores", "categories", "state_regions", "ec_sites"):
        getattr(source, name).write.mode("overwrite").saveAsTable(f"shop_raw.{name}")
    # Two bands made up for the test.
    file = tmp_path / "bands.csv"
    file.write_text("age_lower_limit,age_upper_limit,gene\n0,39,younger\n40,999,older\n", encoding="utf-8")
    built = ledger.purchase_ledger(catalog_tables(spark, "shop_raw"), age_bands_from_csv(spark, str(file)))
    assert built.count() == ledger.purchase_ledger(source).count()
    assert {r[0] for r in built.select("age_category").distinct().collect()} - {None} == {"younger", "older"}
