"""Lookup loading, the ledger's age and region rules, and properties of the physical plans."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.functions.numbers import parse_number
from shoplens.functions.text import canonical_name, canonical_url, has_discount_keyword, name_is_keyword
from shoplens.operators.lookups import age_band_join
from shoplens.plans import ledger, reports
from shoplens.sources.lookups import age_bands, age_bands_from_csv, load_lookup_csv
from shoplens.sources.tables import SourceTables


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "bands.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_band_csv_with_trailing_blank_line(spark):
    path = _csv("age_lower_limit,age_upper_limit,gene\n0,19,20歳未満\n20,29,20代\n\n")
    rows = age_bands_from_csv(spark, path).collect()
    assert [(r.age_lower_limit, r.age_upper_limit, r.gene) for r in rows] == [
        (Decimal(0), Decimal(19), "20歳未満"),
        (Decimal(20), Decimal(29), "20代"),
    ]


def test_header_only_csv_is_empty(spark):
    path = _csv("age_lower_limit,age_upper_limit,gene\n")
    assert age_bands_from_csv(spark, path).count() == 0


def test_bad_band_limit_fails(spark):
    path = _csv("age_lower_limit,age_upper_limit,gene\nzero,19,x\n")
    with pytest.raises(PySparkException):
        age_bands_from_csv(spark, path).collect()


def test_region_csv(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("todofukenn", T.StringType()), T.StructField("region_name", T.StringType())])
    path = _csv("todofukenn,region_name\n北海道,北海道\n東京都,関東\n")
    assert load_lookup_csv(spark, path, schema).count() == 2


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("12.5",), ("-12.5",), ("1e3",), ("1,000",), ("",), ("１２",), (" 980 ",), ("1.280e3",), (None,)], "x string"
    )
    got = [r.v for r in df.select(parse_number("x").alias("v")).collect()]
    assert got == [Decimal(13), Decimal(-13), Decimal(1000), None, None, None, Decimal(980), Decimal(1280), None]
    names = spark.createDataFrame(
        [("【送料無料】緑茶　（500g）",), ("space  cap",), ("a(b(c)d)e",), ("SALE",), ("big sale",), ("オフィス",), ("ＳＡＬＥ",), (None,)],
        "n string",
    )
    rows = names.select(canonical_name("n").alias("c"), has_discount_keyword("n").alias("d"), name_is_keyword("n").alias("k")).collect()
    assert [r.c for r in rows[:3]] == ["緑茶", "space cap", "ad)e"]
    assert [r.d for r in rows[3:]] == [True, True, True, False, False]
    assert [r.k for r in rows[3:]] == [True, False, False, False, False]
    urls = spark.createDataFrame([("https://s.example/a?x=1#t",), ("?a",), ("",), (None,)], "u string")
    assert [r.c for r in urls.select(canonical_url("u").alias("c")).collect()] == ["https://s.example/a", None, None, None]


def test_age_band_edges(spark):
    ages = spark.createDataFrame([(Decimal(v),) for v in (19, 20, 999, 1000, -1)], "age_value decimal(38,0)")
    got = [r.age_category for r in age_band_join(ages, age_bands(spark)).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(got, key=str) == sorted(["20歳未満", "20代", "80歳以上", None, None], key=str)


def _explained(df, mode: str) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_ledger_plan_stays_in_the_jvm(spark, sf001):
    text = _explained(ledger.purchase_ledger(SourceTables(spark, sf001)), "extended")
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_are_pruned(spark, sf001):
    t = SourceTables(spark, sf001)
    text = _explained(reports.monthly_ledger_sales(ledger.purchase_ledger(t)), "formatted")
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    # Monthly totals need no descriptive buyer, store or site columns: they are never read.
    for unused in ("marriage_status", "profession_name", "gender_name", "store_name", "ec_site_name", "destination_postal_code"):
        assert all(unused not in line for line in schemas), unused
    assert "PushedFilters: [IsNotNull(purchase_id)" in text


def test_top_k_windows_are_limited_per_group(spark, sf001):
    led = ledger.purchase_ledger(SourceTables(spark, sf001))
    assert "WindowGroupLimit" in _explained(reports.top_products_per_category(led), "formatted")


def test_hot_product_partition_is_split(spark, sf001):
    """The line-to-listing join splits the hot product's partition at run time.

    Small thresholds make the sf0.01 hot product (a tenth of all lines) count
    as skewed, and broadcasting is off so the join is a sort-merge join.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = ledger.purchase_ledger(SourceTables(spark, sf001))
        df.collect()
        final = _explained(df, "simple")
        assert "isFinalPlan=true" in final
        assert any("SortMergeJoin(skew=true) [item_id" in line for line in final.splitlines())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_recommended_settings_scale_with_input():
    from shoplens.session import recommended_settings

    small = recommended_settings(10 * 1024**2, executor_cores=8)
    big = recommended_settings(100 * 1024**4, executor_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 524_288
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_duplicate_ids_are_dealt_out_before_they_are_counted(spark, sf001):
    """A task that counts ids where it reads them holds every id it meets, as nearly all differ."""
    plan = _explained(jobs.ledger_duplicate_ids(spark, sf001), "simple")
    assert plan.index("partial_count") < plan.index("REPARTITION_BY_NUM")


@pytest.mark.parametrize("report", ["category_sales", "price_elasticity"])
def test_reports_do_not_sort_the_lines_of_a_hot_product(spark, sf001, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "ShuffledHashJoin [item_id" in _explained(getattr(jobs, report)(spark, sf001), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
