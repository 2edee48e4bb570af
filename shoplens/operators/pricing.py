"""Price history per product key and the discounts inferred from it.

The peak price of a line is the highest unit price paid for the same
product key over every line that has a transaction. Instead of a window
partitioned by product key (one hot product would put a large share of all
lines into a single task), the maximum is built bottom-up: a partial
aggregate per ``item_id`` (map-side combined, so a hot item costs one small
row per task), then a roll-up from items to product keys at catalogue grain,
then a join of the result back to lines by ``item_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import parse_number


def lines_with_transaction(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase lines whose purchase_id names a transaction (repeats kept)."""
    return lines.join(purchases.select("purchase_id"), "purchase_id", "left_semi")


def item_price_stats(lines_tx: DataFrame, price_col: str = "unit_price") -> DataFrame:
    """Per item_id (NULL included): max, min, priced and total line counts.

    ``price_col`` is raw text, parsed here.
    """
    price = parse_number(F.col(price_col))
    return lines_tx.groupBy("item_id").agg(
        F.max(price).alias("max_unit_price"),
        F.min(price).alias("min_unit_price"),
        F.count(price).alias("priced_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def item_keys(products: DataFrame, key: Column) -> DataFrame:
    """item_id and its product key for every listing."""
    return products.select("item_id", key.alias("product_key"))


def _keyed_items(item_stats: DataFrame, keys: DataFrame) -> DataFrame:
    # Unknown or NULL item ids keep a NULL key and fall into the NULL group.
    return item_stats.join(keys, "item_id", "left")


def max_price_per_key(item_stats: DataFrame, keys: DataFrame) -> DataFrame:
    """product_key (NULL is one group), max_unit_price and lines per key."""
    return (
        _keyed_items(item_stats, keys)
        .groupBy("product_key")
        .agg(F.max("max_unit_price").alias("max_unit_price"), F.sum("lines").alias("lines"))
    )


def item_peak_prices(keys: DataFrame, key_max: DataFrame) -> DataFrame:
    """Every listing with the maximum of its product key (catalogue grain).

    Listings with a NULL key get the NULL group's maximum (null-safe join).
    """
    km = key_max.select(F.col("product_key").alias("_km_key"), F.col("max_unit_price"))
    return keys.join(km, F.col("product_key").eqNullSafe(F.col("_km_key")), "left").drop("_km_key")


def null_group_max(key_max: DataFrame) -> Column:
    """Scalar subquery: the maximum price of the NULL product-key group."""
    return key_max.where(F.col("product_key").isNull()).select(F.max("max_unit_price")).scalar()


def distinct_prices_per_key(lines_tx: DataFrame, keys: DataFrame, price_col: str = "unit_price") -> DataFrame:
    """Number of distinct parsed prices per product key.

    Deduplicates (item_id, price) first with map-side combining, so a hot item
    contributes one row per distinct price, then counts per key.
    """
    priced = lines_tx.select("item_id", parse_number(F.col(price_col)).alias("_price")).where(
        F.col("_price").isNotNull()
    )
    per_item = priced.groupBy("item_id", "_price").agg(F.lit(1).alias("_one")).drop("_one")
    return (
        per_item.join(keys, "item_id", "left")
        .groupBy("product_key")
        .agg(F.countDistinct("_price").alias("distinct_prices"))
    )
