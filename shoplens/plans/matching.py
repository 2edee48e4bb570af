"""The same product in other stores, found by its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.grams import runs
from shoplens.functions.numbers import parse_number
from shoplens.functions.text import canonical_name
from shoplens.operators.set_similarity import similar_sets
from shoplens.sources.snapshots import ensure_checkpoint_dir

RUN_LENGTH = 3


def latest_prices(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """``item_id`` and the unit price last paid for it; the lowest, if several lines are latest."""
    dated = purchases.where("purchased_at IS NOT NULL").select("purchase_id", "purchased_at")
    priced = lines.select("purchase_id", "item_id", parse_number("unit_price").alias("price")).where("price IS NOT NULL AND item_id IS NOT NULL")
    latest = F.max(F.struct("purchased_at", (-F.col("price")).alias("negated")))
    return priced.join(dated, "purchase_id").groupBy("item_id").agg(latest.alias("_last")).select(
        "item_id", (-F.col("_last.negated")).cast("decimal(38,0)").alias("price")
    )


def cross_store_prices(products: DataFrame, lines: DataFrame, purchases: DataFrame, percent: int = 80) -> DataFrame:
    """Listings that other stores offer too, with the number of these offers and the cheapest.

    Names match if at least ``percent`` % of their runs of three characters are the same. Only different
    names are compared, and offers are summed up per name and store before they meet,
    so a name that very many listings share costs no pairs of listings.
    """
    ensure_checkpoint_dir(products.sparkSession)
    named = products.where("store_id IS NOT NULL").select("item_id", "store_id", canonical_name("item_name").alias("text"))
    offers = named.where(F.char_length("text") >= RUN_LENGTH).join(latest_prices(lines, purchases), "item_id").checkpoint(eager=True)
    names = offers.groupBy("text").agg(F.min("item_id").alias("name")).checkpoint(eager=True)
    offers = offers.join(names, "text").select("item_id", "store_id", "price", "name").checkpoint(eager=True)

    grams = names.select("name", F.array_distinct(runs("text", RUN_LENGTH)).alias("runs"))
    near = similar_sets(grams, "name", "runs", percent).checkpoint(eager=True)
    own = names.select("name", F.col("name").alias("other"))
    links = own.union(near.select("a", "b")).union(near.select("b", "a"))

    per_store = offers.groupBy(F.col("name").alias("other"), "store_id").agg(
        F.count("*").alias("offers"), F.min(F.struct("price", "item_id")).alias("cheapest")
    )
    # What every name finds, one row per store.
    found = links.join(per_store, "other").groupBy("name", "store_id").agg(F.sum("offers").alias("offers"), F.min("cheapest").alias("cheapest"))
    found = found.checkpoint(eager=True)
    # The best offer of another store is the best or second best of all stores' best offers.
    order = Window.partitionBy("name").orderBy("cheapest")
    best = found.withColumn("place", F.row_number().over(order)).where("place <= 2").groupBy("name").agg(
        F.min(F.when(F.col("place") == 1, F.struct("store_id", "cheapest"))).alias("first"),
        F.min(F.when(F.col("place") == 2, F.struct("store_id", "cheapest"))).alias("second"),
    )
    totals = found.groupBy("name").agg(F.sum("offers").alias("all_offers")).join(best, "name").checkpoint(eager=True)
    elsewhere = F.when(F.col("first.store_id") != F.col("store_id"), F.col("first.cheapest")).otherwise(F.col("second.cheapest"))
    return (
        offers.join(found.select("name", "store_id", "offers"), ["name", "store_id"])
        .join(totals, "name")
        .withColumn("matches", F.col("all_offers") - F.col("offers"))
        .where("matches > 0")
        .withColumn("elsewhere", elsewhere)
        .select("item_id", "price", "matches", F.col("elsewhere.item_id").alias("cheapest_item_id"), F.col("elsewhere.price").alias("cheapest_price"))
    )
