"""Reports over the purchase ledger.

Each takes the ledger (a published table or the lazily built DataFrame) and
aggregates it. Aggregations are partial (map-side combined), so a hot product
or buyer adds one row per task to the shuffle, not its share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import DISCOUNT_KEYWORDS, contains_keyword, product_key
from shoplens.functions.time import DEFAULT_TIME_ZONE, month_of
from shoplens.operators.hierarchy import ancestor_pairs
from shoplens.operators.quality import (
    check_accepted_values,
    check_no_rows,
    check_not_null,
    check_relationship,
    check_unique,
    test_report,
)


def ledger_data_tests(ledger: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """The five data tests of the ledger, each reported by name."""
    return test_report(
        [
            ("not_null_id", check_not_null(ledger, "id")),
            ("unique_id", check_unique(ledger, "id")),
            ("relationship_id", check_relationship(ledger, "id", purchase_lines, "purchase_item_id")),
            ("accepted_values_is_discount", check_accepted_values(ledger, "is_discount", [True, False])),
            ("no_null_category_level_1", check_no_rows(ledger, F.col("category_level_1").isNull())),
        ]
    )


def ledger_duplicate_ids(ledger: DataFrame, tasks: int | None = None) -> DataFrame:
    """Ledger ids on more than one row, with the row count.

    Nearly all ids differ, so counting them before they are dealt out saves nothing and takes memory for
    each. ``tasks`` deals them out first, to so many tasks.
    """
    ids = ledger.select("id")
    return check_unique(ids.repartition(tasks, "id") if tasks else ids, "id").select("id", "rows")


def monthly_ledger_sales(ledger: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Lines, units, revenue, discounted lines and discount per local calendar month."""
    return ledger.groupBy(month_of(ledger, "purchased_at", time_zone).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.count_if(F.col("is_discount")).alias("discount_lines"),
        F.sum("discount_amount").alias("discount_total"),
    )


def category_sales(ledger: DataFrame) -> DataFrame:
    """Lines, revenue and distinct buyers per top two category levels."""
    return ledger.groupBy("category_level_1", "category_level_2").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
        F.countDistinct("user_id_hash").alias("buyers"),
    )


def region_age_sales(ledger: DataFrame) -> DataFrame:
    """Lines, revenue, distinct buyers and discount per region and age band."""
    return ledger.groupBy("region_name", "age_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
        F.countDistinct("user_id_hash").alias("buyers"),
        F.sum("discount_amount").alias("discount_total"),
    )


def site_store_sales(ledger: DataFrame) -> DataFrame:
    """Lines, revenue and discount per marketplace and store name."""
    return ledger.groupBy("ec_site_name", "store_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
        F.sum("discount_amount").alias("discount_total"),
    )


def discount_share_by_category(ledger: DataFrame) -> DataFrame:
    """Share of lines flagged as discounted per top-level category."""
    agg = ledger.groupBy("category_level_1").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_discount")).alias("discount_lines")
    )
    return agg.withColumn("discount_share", (F.col("discount_lines") / F.col("lines")).cast("double"))


def discount_signal_agreement(ledger: DataFrame) -> DataFrame:
    """Lines and discount per (name flag, price-gap signal) pair."""
    d = F.col("discount_amount")
    signal = F.when(d > 0, "gap").when(d == 0, "none").otherwise("unknown")
    return ledger.groupBy("is_discount", signal.alias("price_signal")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("discount_amount").alias("discount_total")
    )


def _ranked(df: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """Top ``k`` rows per partition with a 1-based int ``rank``.

    ``row_number`` with a small limit lets Spark apply a group limit before the
    shuffle, so each task sends at most ``k`` rows per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_discounted_product_keys(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product keys with the largest total discount."""
    agg = (
        ledger.groupBy(product_key("item_url", "item_name").alias("product_key"))
        .agg(F.sum("discount_amount").alias("discount_total"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("discount_total").isNotNull())
    )
    order = [F.col("discount_total").desc(), F.col("product_key").asc_nulls_last()]
    # A global top-k: the limit keeps k rows per task before the single final sort.
    top = agg.orderBy(*order).limit(k)
    return _ranked(top, [], order, k).select("rank", "product_key", "discount_total", "lines")


def top_products_per_category(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product keys by revenue within each top-level category."""
    agg = (
        ledger.groupBy("category_level_1", product_key("item_url", "item_name").alias("product_key"))
        .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("revenue").isNotNull())
    )
    order = [F.col("revenue").desc(), F.col("product_key").asc_nulls_last()]
    return _ranked(agg, ["category_level_1"], order, k).select(
        "category_level_1", "rank", "product_key", "revenue", "lines"
    )


def buyer_purchase_summary(ledger: DataFrame) -> DataFrame:
    """Per known buyer: purchases, lines, revenue, first and last purchase time."""
    return (
        ledger.where(F.col("user_id_hash").isNotNull())
        .groupBy("user_id_hash")
        .agg(
            F.countDistinct("purchased_id").alias("purchases"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_price").alias("revenue"),
            F.min("purchased_at").alias("first_purchase_at"),
            F.max("purchased_at").alias("last_purchase_at"),
        )
    )


def discount_keyword_hits(products: DataFrame, ledger: DataFrame, keywords: tuple[str, ...] = DISCOUNT_KEYWORDS) -> DataFrame:
    """Listings, ledger lines and single-keyword listings per sale keyword.

    Ledger rows are first counted per distinct item name (map-side combined),
    so keyword tests run once per name rather than once per line.
    """
    spark = products.sparkSession

    def hits(names: DataFrame, weight: str | None) -> DataFrame:
        flags = F.array(*[F.when(contains_keyword("item_name", kw), F.lit(kw)) for kw in keywords])
        matched = names.select(
            F.filter(flags, lambda x: x.isNotNull()).alias("_kws"),
            (F.col(weight) if weight else F.lit(1).cast("bigint")).alias("_w"),
        )
        return matched.select(F.explode("_kws").alias("keyword"), "_w", (F.size("_kws") == 1).alias("_only"))

    listing_hits = hits(products.select("item_name"), None).groupBy("keyword").agg(
        F.sum("_w").alias("listings"), F.sum(F.when(F.col("_only"), F.col("_w")).otherwise(0)).alias("only_keyword_listings")
    )
    per_name = ledger.groupBy("item_name").agg(F.count(F.lit(1)).alias("_n"))
    ledger_hits = hits(per_name, "_n").groupBy("keyword").agg(F.sum("_w").alias("ledger_lines"))
    all_keywords = spark.createDataFrame([(kw,) for kw in keywords], "keyword string")
    return (
        all_keywords.join(listing_hits, "keyword", "left")
        .join(ledger_hits, "keyword", "left")
        .select(
            "keyword",
            F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
            F.coalesce("ledger_lines", F.lit(0)).cast("bigint").alias("ledger_lines"),
            F.coalesce("only_keyword_listings", F.lit(0)).cast("bigint").alias("only_keyword_listings"),
        )
    )


def category_subtree_sales(ledger_with_keys: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines and revenue rolled up to every category over its whole subtree.

    ``ledger_with_keys`` must carry ``category_id`` (see
    :func:`shoplens.plans.ledger.ledger_lines`). Lines are first aggregated per
    leaf category, then spread to every node on the category's walk up the
    tree (each node once, even on a cycle) and summed per node.
    """
    per_category = ledger_with_keys.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_price").alias("_revenue")
    )
    pairs = ancestor_pairs(categories)
    rolled = (
        per_category.join(pairs, "category_id")
        .groupBy(F.col("ancestor_id").alias("_node"))
        .agg(F.sum("_lines").alias("lines"), F.sum("_revenue").alias("revenue"))
    )
    return categories.select("category_id").join(rolled, F.col("category_id") == F.col("_node"), "left").select(
        "category_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("revenue").cast("decimal(38,0)").alias("revenue"),
    )


def category_revenue_by_depth(ledger_with_keys: DataFrame, categories: DataFrame) -> DataFrame:
    """Ledger lines and revenue by the depth and walk ending of each line's category.

    ``depth`` counts the nodes on the walk up from the listing's category and
    ``ends_by`` says how it ends (root, missing_parent, cycle), as in
    :func:`shoplens.operators.hierarchy.full_paths`. Lines are aggregated per
    category first, so only one row per category meets the walk results.
    """
    from shoplens.operators.hierarchy import ancestor_walks

    per_category = ledger_with_keys.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_price").alias("_revenue")
    )
    walks = ancestor_walks(categories).select(
        F.col("category_id").alias("_w_id"), F.size("visited").cast("int").alias("depth"), "ends_by"
    )
    return (
        per_category.join(walks, F.col("category_id") == F.col("_w_id"), "left")
        .groupBy("depth", "ends_by")
        .agg(F.sum("_lines").alias("lines"), F.sum("_revenue").alias("revenue"))
        .select("depth", "ends_by", "lines", F.col("revenue").cast("decimal(38,0)").alias("revenue"))
    )
