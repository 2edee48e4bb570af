"""Inputs that only large or dirty sources have: long chains, many files, huge ids and numbers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.functions.numbers import age_decade, parse_number
from shoplens.operators.components import connected_components
from shoplens.operators.sketches import heavy_hitters


def test_a_long_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(7).shuffle(names)
    edges = [(n, f"link{i}") for i, pair in enumerate(zip(names, names[1:])) for n in pair]
    nodes = spark.createDataFrame([(n,) for n in [*names, 5000]], "node long")
    found = connected_components(nodes, spark.createDataFrame(edges, "node long, token string"), "node", "token")
    groups = {r.node: r.group_id for r in found.collect()}
    assert groups.pop(5000) == 5000
    assert len(groups) == 1000 and set(groups.values()) == {0}


def test_dirty_numbers_do_not_stop_a_job(spark):
    ages = spark.createDataFrame([("1e35",), ("-1",), ("9" * 36,), ("45.5",), ("980\n",), (None,)], "age string")
    found = [str(r[0]) for r in ages.select(age_decade(parse_number("age"))).collect()]
    assert found == ["1" + "0" * 35, "-10", "9" * 35 + "0", "40", "None", "None"]


def test_frequent_ids_keep_all_digits_beside_nulls(spark):
    big = 2**53 + 1
    ids = spark.range(100).select(F.when(F.col("id") < 91, F.lit(big)).alias("item_id"))
    (row,) = heavy_hitters(ids, "item_id").collect()
    assert row.item_id == big and abs(row.share_estimate - 0.91) < 0.002


def test_sources_with_the_same_folder_name_have_their_own_tables():
    assert jobs.table_name("/a/raw", "ledger") != jobs.table_name("/b/raw", "ledger")
    assert jobs.table_name("/a/raw/", "ledger") == jobs.table_name("/a/raw", "ledger")
