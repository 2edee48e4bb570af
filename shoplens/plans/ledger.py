"""The wide purchase ledger and the pieces it is made of.

One ledger row per purchase line that has a transaction and whose product has
a top-level category, enriched with buyer, store, marketplace, category names
and the inferred discount.

Plan shape (see ``purchase_ledger``):

* catalogue-grain work first: every listing gets its store, marketplace,
  flattened category levels, sale flag and product key (``item_dimension``);
  every buyer gets age band and region (``buyer_dimension``). Small lookup
  tables join at this grain, never at line grain.
* purchases join buyers at purchase grain;
* lines join purchases (inner: lines without a transaction drop out);
* peak prices come from a partial aggregate per item rolled up to product
  keys (:mod:`shoplens.operators.pricing`), joined to listings;
* lines join the listing dimension once. The category filter sits above that
  join, so Catalyst turns it into an inner join and filters the dimension.
  The sale flag rides on the listing dimension (listing ids are unique), so
  no separate flag join is needed.

Lines therefore cross the network twice (by purchase_id, then by item_id).
Hot keys (one product with a tenth of all lines, one account with 2% of
purchases) are split by adaptive skew-join handling; the price maximum never
gathers a hot key in one task because it is combined map-side.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import discount_amount, line_total, parse_number
from shoplens.functions.text import (
    canonical_name,
    canonical_url,
    has_discount_keyword,
    name_is_keyword,
    product_key,
)
from shoplens.operators.hierarchy import ancestor_slots, category_levels
from shoplens.operators.lookups import age_band_join, buyer_age_columns, region_lookup
from shoplens.operators.pricing import (
    item_keys,
    item_price_stats,
    item_peak_prices,
    lines_with_transaction,
    max_price_per_key,
    null_group_max,
)
from shoplens.operators.sizing import broadcast_if_small
from shoplens.sources.lookups import age_bands

LEDGER_COLUMNS: list[str] = [
    "id",
    "purchased_id",
    "purchased_at",
    "ec_site_name",
    "unit_price",
    "amount",
    "total_price",
    "user_id_hash",
    "item_name",
    "item_url",
    "destination_postal_code",
    "store_name",
    "gender_name",
    "age",
    "age_decade",
    "state_name",
    "region_name",
    "age_category",
    "marriage_status",
    "profession_name",
    "occupation_name",
    "category_level_1",
    "category_level_2",
    "category_level_3",
    "category_level_4",
    "is_discount",
    "discount_amount",
]


STORE_COLUMNS = {"store_name", "ec_site_name"}
BUYER_COLUMNS = {
    "user_id_hash",
    "gender_name",
    "age",
    "age_decade",
    "state_name",
    "region_name",
    "age_category",
    "marriage_status",
    "profession_name",
    "occupation_name",
}


# ---------------------------------------------------------------- listings


def canonical_product_keys(products: DataFrame) -> DataFrame:
    """Canonical name, canonical URL and product key of every listing."""
    return products.select(
        "item_id",
        canonical_name("item_name").alias("canonical_name"),
        canonical_url("item_url").alias("canonical_url"),
        product_key("item_url", "item_name").alias("product_key"),
    )


def product_discount_flags(products: DataFrame) -> DataFrame:
    """Lenient (substring) and whole-name sale flags of every listing."""
    return products.select(
        "item_id",
        has_discount_keyword("item_name").alias("is_discount"),
        name_is_keyword("item_name").alias("name_is_keyword"),
    )


def category_ancestor_slots(categories: DataFrame) -> DataFrame:
    """Each category beside its parent, grandparent and great-grandparent."""
    return ancestor_slots(categories, depth=4)


def product_category_levels(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category names by declared level 1 to 4 for every listing."""
    levels = category_levels(categories).withColumnRenamed("category_id", "_cat_id")
    levels = broadcast_if_small(levels, measured=categories)
    joined = products.select("item_id", "category_id").join(
        levels, F.col("category_id") == F.col("_cat_id"), "left"
    )
    return joined.select("item_id", *[f"category_level_{n}" for n in range(1, 5)])


def store_dimension(stores: DataFrame, ec_sites: DataFrame) -> DataFrame:
    """store_id, store_name and the marketplace name of every store."""
    sites = ec_sites.select(F.col("ec_site_id").alias("_site_id"), "ec_site_name")
    return stores.join(sites, F.col("ec_site_id") == F.col("_site_id"), "left").select(
        "store_id", "store_name", "ec_site_name"
    )


def item_dimension(products: DataFrame, categories: DataFrame, store_dim: DataFrame | None) -> DataFrame:
    """One row per listing with everything the ledger needs from the catalogue.

    Without ``store_dim`` (see :func:`store_dimension`) the store columns are left out.

    Stores and category levels are joined at catalogue grain. Spark plans the
    store join from the stores table's file size (broadcast below its
    threshold, a shuffle join above). The category levels come from
    self-joins whose size Spark cannot estimate, so they are broadcast only
    after counting the category table.
    """
    levels = category_levels(categories).withColumnRenamed("category_id", "_cat_id")
    levels = broadcast_if_small(levels, measured=categories)
    items = products.join(levels, F.col("category_id") == F.col("_cat_id"), "left")
    if store_dim is not None:
        items = items.join(store_dim.withColumnRenamed("store_id", "_st_id"), F.col("store_id") == F.col("_st_id"), "left")
    return items.select(
        "item_id",
        "item_name",
        "item_url",
        "category_id",
        *(sorted(STORE_COLUMNS) if store_dim is not None else []),
        *[f"category_level_{n}" for n in range(1, 5)],
        has_discount_keyword("item_name").alias("is_discount"),
        product_key("item_url", "item_name").alias("product_key"),
    )


# ---------------------------------------------------------------- buyers


def buyer_age_bands(buyers: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Parsed age, age decade and recomputed age band of every buyer."""
    bands = bands if bands is not None else age_bands(buyers.sparkSession)
    parsed = buyers.select("user_id", *buyer_age_columns("age"))
    return age_band_join(parsed, bands).select("user_id", "age_value", "age_decade", "age_category")


def buyer_regions(buyers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Region of every buyer by its trimmed state name."""
    return region_lookup(buyers.select("user_id", "state_name"), state_regions).select("user_id", "region_name")


def buyer_dimension(buyers: DataFrame, state_regions: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """One row per buyer with the raw attributes plus age band and region."""
    bands = bands if bands is not None else age_bands(buyers.sparkSession)
    b = buyers.select(
        "user_id",
        "gender_name",
        "age",
        "state_name",
        "marriage_status",
        "profession_name",
        "occupation_name",
        *buyer_age_columns("age"),
    )
    return region_lookup(age_band_join(b, bands), state_regions).drop("age_value")


# ---------------------------------------------------------------- lines


def parsed_line_values(lines: DataFrame) -> DataFrame:
    """Parsed unit price and quantity of every line, and their product."""
    up = parse_number("unit_price")
    am = parse_number("amount")
    return lines.select(
        "purchase_item_id",
        up.alias("unit_price"),
        am.alias("amount"),
        line_total(up, am).alias("total_price"),
    )


def max_price_per_product_key(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Highest parsed unit price and line count per product key (NULL key included)."""
    stats = item_price_stats(lines_with_transaction(lines, purchases))
    keys = item_keys(products, product_key("item_url", "item_name"))
    return max_price_per_key(stats, keys).select("product_key", "max_unit_price", "lines")


def _peak_prices(lines: DataFrame, purchases: DataFrame, keys: DataFrame) -> tuple[DataFrame, F.Column]:
    stats = item_price_stats(lines_with_transaction(lines, purchases))
    key_max = max_price_per_key(stats, keys)
    return item_peak_prices(keys, key_max), null_group_max(key_max)


def line_discount_amounts(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Discount of every line with a transaction against its product's highest price."""
    keys = item_keys(products, product_key("item_url", "item_name"))
    ref, null_max = _peak_prices(lines, purchases, keys)
    ref = ref.select(F.col("item_id").alias("_ref_item"), "product_key", "max_unit_price", F.lit(True).alias("_known"))
    tx = lines_with_transaction(lines, purchases)
    joined = tx.join(ref, F.col("item_id") == F.col("_ref_item"), "left")
    max_price = F.when(F.col("_known"), F.col("max_unit_price")).otherwise(null_max)
    up = parse_number("unit_price")
    am = parse_number("amount")
    return joined.select(
        "purchase_item_id",
        "product_key",
        max_price.alias("max_unit_price"),
        discount_amount(max_price, up, am).alias("discount_amount"),
    )


# ---------------------------------------------------------------- ledger


def product_key_maxima(tables) -> DataFrame:
    """product_key (NULL is one group), max_unit_price and lines over every line with a transaction."""
    keys = item_keys(tables.products, product_key("item_url", "item_name"))
    stats = item_price_stats(lines_with_transaction(tables.purchase_lines, tables.purchases))
    return max_price_per_key(stats, keys)


def ledger_lines(
    tables,
    bands: DataFrame | None = None,
    categorized_only: bool = True,
    key_max: DataFrame | None = None,
    lines: DataFrame | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Ledger rows plus helper keys (item_id, category_id, user_id, product_key).

    ``tables`` offers the raw tables as attributes (see
    :class:`shoplens.sources.tables.SourceTables`). ``key_max`` supplies the
    peak price per product key when it is already known (default:
    computed over all lines); ``lines`` restricts which purchase lines are
    enriched (default: all of them), without changing the peak prices.

    With ``columns`` only these are returned. Tables that serve none of them are neither read
    nor joined: ids are unique in the master tables, so their joins never change the rows.
    """
    wanted = lambda some: columns is None or not set(some).isdisjoint(columns)
    items = item_dimension(
        tables.products, tables.categories, store_dimension(tables.stores, tables.ec_sites) if wanted(STORE_COLUMNS) else None
    )
    max_price = F.lit(None)
    if wanted({"discount_amount"}):
        key_max = key_max if key_max is not None else product_key_maxima(tables)
        # Lines of unknown listings never carry a top-level category, so only the
        # uncategorized view needs the NULL-key group's maximum for them.
        null_max = F.lit(None) if categorized_only else null_group_max(key_max)
        km = key_max.select(F.col("product_key").alias("_km_key"), "max_unit_price")
        items = items.join(km, F.col("product_key").eqNullSafe(F.col("_km_key")), "left").drop("_km_key")
        max_price = F.when(F.col("_item_known"), F.col("max_unit_price")).otherwise(null_max)
    items = (
        items.withColumn("_item_known", F.lit(True))
        .withColumnRenamed("item_id", "_dim_item")
        .withColumnRenamed("category_id", "_dim_category")
    )

    purchases = tables.purchases
    if wanted(BUYER_COLUMNS):
        buyers = buyer_dimension(tables.buyers, tables.state_regions, bands).withColumnRenamed("user_id", "user_id_hash")
        purchases = purchases.join(buyers, F.col("user_id") == F.col("user_id_hash"), "left")

    lines = (lines if lines is not None else tables.purchase_lines).select(
        "purchase_item_id",
        "purchase_id",
        "item_id",
        parse_number("unit_price").alias("_unit_price"),
        parse_number("amount").alias("_amount"),
    )
    with_tx = lines.join(purchases, "purchase_id", "inner")
    if columns is not None and len(columns) < len(LEDGER_COLUMNS):
        # Few columns of the listings fit into a task, so the many lines of a hot product needn't be sorted to meet them.
        items = items.hint("shuffle_hash")
    joined = with_tx.join(items, F.col("item_id") == F.col("_dim_item"), "left")
    if categorized_only:
        joined = joined.where(F.col("category_level_1").isNotNull())
    computed = {
        "id": F.col("purchase_item_id"),
        "purchased_id": F.col("purchase_id"),
        "unit_price": F.col("_unit_price"),
        "amount": F.col("_amount"),
        "total_price": line_total("_unit_price", "_amount"),
        "is_discount": F.coalesce(F.col("is_discount"), F.lit(False)),
        "discount_amount": discount_amount(max_price, "_unit_price", "_amount"),
        "category_id": F.col("_dim_category"),
    }
    shown = columns if columns is not None else [*LEDGER_COLUMNS, "item_id", "category_id", "user_id", "product_key"]
    return joined.select(*[computed.get(name, F.col(name)).alias(name) for name in shown])


def purchase_ledger(tables, bands: DataFrame | None = None) -> DataFrame:
    """The 27-column purchase ledger, in its fixed column order."""
    return ledger_lines(tables, bands, columns=LEDGER_COLUMNS)


# ---------------------------------------------------------------- price history and segments


def product_key_price_ranges(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per product key: lines, priced lines, lowest and highest price, distinct prices."""
    from shoplens.operators.pricing import distinct_prices_per_key

    tx = lines_with_transaction(lines, purchases)
    keys = item_keys(products, product_key("item_url", "item_name"))
    per_key = (
        item_price_stats(tx)
        .join(keys, "item_id", "left")
        .groupBy("product_key")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("priced_lines").alias("priced_lines"),
            F.min("min_unit_price").alias("min_unit_price"),
            F.max("max_unit_price").alias("max_unit_price"),
        )
    )
    distinct = distinct_prices_per_key(tx, keys).withColumnRenamed("product_key", "_dp_key")
    return per_key.join(distinct, F.col("product_key").eqNullSafe(F.col("_dp_key")), "left").select(
        "product_key",
        "lines",
        "priced_lines",
        "min_unit_price",
        "max_unit_price",
        F.coalesce("distinct_prices", F.lit(0)).cast("bigint").alias("distinct_prices"),
    )


def buyer_segments(buyers: DataFrame, state_regions: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Buyer counts per gender, recomputed age band and region (NULLs are groups)."""
    dim = buyer_dimension(buyers, state_regions, bands)
    return dim.groupBy("gender_name", "age_category", "region_name").agg(F.count(F.lit(1)).alias("buyers"))
