"""Properties of the ledger that hold for any input."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shoplens.plans import ledger, reports
from shoplens.sources.tables import SourceTables
from tests.compare import spark_rows


def test_discounts_are_null_or_not_negative(spark, odd):
    led = ledger.purchase_ledger(SourceTables(spark, odd))
    assert led.where(F.col("discount_amount") < 0).count() == 0
    assert led.where(F.col("category_level_1").isNull()).count() == 0
    assert led.where(F.col("is_discount").isNull()).count() == 0


def test_ids_unique_without_repeated_lines(spark, odd):
    t = SourceTables(spark, odd)
    once = t.with_tables(purchase_lines=t.purchase_lines.dropDuplicates())
    led = ledger.purchase_ledger(once)
    assert reports.ledger_duplicate_ids(led).count() == 0
    assert led.count() == led.select("id").distinct().count()


def test_result_does_not_depend_on_partitioning(spark, odd):
    t = SourceTables(spark, odd)
    base = Counter(spark_rows(ledger.purchase_ledger(t)))
    for n in (3, 17):
        spread = t.with_tables(
            purchase_lines=t.purchase_lines.repartition(n),
            purchases=t.purchases.repartition(n, "user_id"),
            products=t.products.repartition(n),
            buyers=t.buyers.repartition(n),
        )
        assert Counter(spark_rows(ledger.purchase_ledger(spread))) == base
