"""Job entry points: one function per model, taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``. Each job reads what
it needs with declared schemas and returns a DataFrame; jobs whose model is
stored as a table write it (see :mod:`shoplens.sources.snapshots`) and return
the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import hashlib
import math
import re

from shoplens.operators.hierarchy import full_paths
from shoplens.plans import activity, baskets, catalog, checks, demand, ledger, matching, orders, release, reports, search, suggestions
from shoplens.plans import hybrid_search as hybrid
from shoplens.sources import snapshots
from shoplens.sources.tables import SourceTables

# Ids that one task counts at once; bounds its memory.
IDS_PER_TASK = 1_000_000


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def table_name(source_dir: str, name: str) -> str:
    """Stored-table name of model ``name`` built from ``source_dir``.

    Tables are grouped by the source folder's name and a checksum of its whole path, so
    models built from different sources never read each other's tables.
    """
    path = re.sub(r"/+", "/", source_dir.rstrip("/"))
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", path.rsplit("/", 1)[-1])
    return f"{base}-{hashlib.sha256(path.encode()).hexdigest()[:12]}/{name}"


def _publisher(source_dir: str):
    def publish(df: DataFrame, name: str) -> DataFrame:
        return snapshots.publish(df, table_name(source_dir, name))

    return publish


def _ledger(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The ledger, or only the named columns of it with the joins that they need."""
    return ledger.ledger_lines(_tables(spark, source_dir), columns=columns or ledger.LEDGER_COLUMNS)


# ---------------------------------------------------------------- ledger family


def purchase_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the ledger, replace the stored ledger table, and test the written table."""
    t = _tables(spark, source_dir)
    publish = _publisher(source_dir)
    written = publish(ledger.purchase_ledger(t), "purchase_ledger")
    publish(reports.ledger_data_tests(written, t.purchase_lines), "ledger_data_tests")
    return written


def ledger_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ledger, then run the five data tests on the written table."""
    t = _tables(spark, source_dir)
    publish = _publisher(source_dir)
    written = publish(ledger.purchase_ledger(t), "purchase_ledger")
    return publish(reports.ledger_data_tests(written, t.purchase_lines), "ledger_data_tests")


def canonical_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.canonical_product_keys(_tables(spark, source_dir).products)


def parsed_line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.parsed_line_values(_tables(spark, source_dir).purchase_lines)


def category_ancestor_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.category_ancestor_slots(_tables(spark, source_dir).categories)


def product_category_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledger.product_category_levels(t.products, t.categories)


def product_discount_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.product_discount_flags(_tables(spark, source_dir).products)


def buyer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.buyer_age_bands(_tables(spark, source_dir).buyers)


def buyer_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledger.buyer_regions(t.buyers, t.state_regions)


def max_price_per_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledger.max_price_per_product_key(t.purchase_lines, t.purchases, t.products)


def line_discount_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledger.line_discount_amounts(t.purchase_lines, t.purchases, t.products)


def product_key_price_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledger.product_key_price_ranges(t.purchase_lines, t.purchases, t.products)


# ---------------------------------------------------------------- ledger reports


def monthly_ledger_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_ledger_sales(_ledger(spark, source_dir, "purchased_at", "amount", "total_price", "is_discount", "discount_amount"))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_sales(_ledger(spark, source_dir, "category_level_1", "category_level_2", "total_price", "user_id_hash"))


def region_age_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_age_sales(_ledger(spark, source_dir, "region_name", "age_category", "total_price", "user_id_hash", "discount_amount"))


def site_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.site_store_sales(_ledger(spark, source_dir, "ec_site_name", "store_name", "total_price", "discount_amount"))


def discount_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.discount_share_by_category(_ledger(spark, source_dir, "category_level_1", "is_discount"))


def discount_signal_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.discount_signal_agreement(_ledger(spark, source_dir, "is_discount", "discount_amount"))


def top_discounted_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_discounted_product_keys(_ledger(spark, source_dir, "item_url", "item_name", "discount_amount"))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_category(_ledger(spark, source_dir, "category_level_1", "item_url", "item_name", "total_price"))


def buyer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.buyer_purchase_summary(_ledger(spark, source_dir, "user_id_hash", "purchased_id", "purchased_at", "total_price"))


def ledger_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    tasks = math.ceil(_tables(spark, source_dir).purchase_lines.count() / IDS_PER_TASK)
    return reports.ledger_duplicate_ids(_ledger(spark, source_dir, "id"), max(tasks, spark.sparkContext.defaultParallelism))


def discount_keyword_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.discount_keyword_hits(t.products, ledger.ledger_lines(t, columns=["item_name"]))


def category_subtree_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.category_subtree_sales(ledger.ledger_lines(t, columns=["category_id", "total_price"]), t.categories)


# ---------------------------------------------------------------- purchases and orders


def monthly_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_active_buyers(_tables(spark, source_dir).purchases)


def approx_monthly_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_monthly_active_buyers(_tables(spark, source_dir).purchases)


def monthly_email_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_email_counts(_tables(spark, source_dir).purchases)


def approx_hot_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_hot_items(_tables(spark, source_dir).purchase_lines)


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich orders with customers and store the result for the monthly roll-up."""
    t = _tables(spark, source_dir)
    enriched = orders.orders_with_customers(t.shop_orders, t.shop_customers)
    return _publisher(source_dir)(enriched, "orders_with_customers")


def monthly_order_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ordered quantity, computed from the stored enriched orders table."""
    enriched = orders_with_customers(spark, source_dir)
    return _publisher(source_dir)(orders.monthly_order_sales(enriched), "monthly_order_sales")


def monthly_sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return orders.monthly_sales_by_location(orders.orders_with_customers(t.shop_orders, t.shop_customers))


def shop_monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.shop_monthly_orders(_tables(spark, source_dir).shop_orders)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return orders.customer_order_summary(t.shop_orders, t.shop_customers)


# ---------------------------------------------------------------- catalogue


def latest_item_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile listing names by URL and replace the stored table."""
    renamed = catalog.latest_item_names(_tables(spark, source_dir).products)
    return _publisher(source_dir)(renamed, "latest_item_names")


def latest_name_per_url(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.latest_name_per_url(_tables(spark, source_dir).products)


def renamed_product_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.renamed_product_pages(_tables(spark, source_dir).products)


def caption_listing_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return catalog.caption_listing_mismatches(t.product_captions, t.products)


def product_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.product_identity_groups(_tables(spark, source_dir).products)


# ---------------------------------------------------------------- categories


def category_full_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_paths(_tables(spark, source_dir).categories)


def category_tree_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.category_tree_anomalies(_tables(spark, source_dir).categories)


# ---------------------------------------------------------------- source checks


def source_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_key_profile(_tables(spark, source_dir))


def source_relationship_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_relationship_orphans(_tables(spark, source_dir))


def orphan_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return checks.orphan_purchase_lines(t.purchase_lines, t.purchases)


def uncategorized_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return checks.uncategorized_lines(t.purchase_lines, t.purchases, t.products, t.categories)


def line_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.line_parse_failures(_tables(spark, source_dir).purchase_lines)


def total_price_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.total_price_mismatches(_tables(spark, source_dir).purchase_lines)


def buyer_age_category_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.buyer_age_category_mismatches(_tables(spark, source_dir).buyers)


def duplicate_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_purchase_lines(_tables(spark, source_dir).purchase_lines)


def buyer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ledger.buyer_segments(t.buyers, t.state_regions)


# ---------------------------------------------------------------- search


def caption_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.caption_chunks(_tables(spark, source_dir).product_captions)


def embed_caption_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embed every caption chunk anew and store the vector table that search scans."""
    return _chunk_vectors(spark, source_dir, rebuild=True)


def _chunk_vectors(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored vector table of all search jobs, after embedding what is new or changed."""
    from shoplens.plans.incremental import refresh_chunk_vectors

    captions = _tables(spark, source_dir).product_captions
    return refresh_chunk_vectors(captions, table_name(source_dir, "chunk_vectors"), rebuild=rebuild).vectors


def embed_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.embed_questions(_tables(spark, source_dir).shopper_questions)


def _hits(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    stored = _chunk_vectors(spark, source_dir)
    return search.retrieve_items(search.embed_questions(t.shopper_questions), stored, t.product_captions)


def retrieve_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every question against the stored chunk vectors, brought up to date first."""
    return _hits(spark, source_dir)


def answer_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrieve, prompt and complete every question; store the answers."""
    t = _tables(spark, source_dir)
    answers = search.answer_questions(t.shopper_questions, _hits(spark, source_dir))
    return _publisher(source_dir)(answers, "answers")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.nearest_vectors(_tables(spark, source_dir).embeddings)


def approx_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.approx_nearest_vectors(_tables(spark, source_dir).embeddings)


# ---------------------------------------------------------------- incremental and streaming


def ledger_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stored ledger from the current inputs (full build on the first run)."""
    from shoplens.plans.incremental import refresh_ledger

    return refresh_ledger(_tables(spark, source_dir), table_name(source_dir, "ledger_refresh")).ledger


def _work_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{snapshots.output_root(spark)}/{table_name(source_dir, name)}"


def ledger_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read lines and purchases as streams until caught up; return the stored ledger."""
    from shoplens.streaming.ledger_stream import follow_masters, run_ledger_stream, table_stream

    name, work = table_name(source_dir, "ledger_stream"), _work_dir(spark, source_dir, "ledger_stream_work")
    masters = _tables(spark, source_dir)
    lines, purchases = (table_stream(spark, source_dir, n) for n in ("purchase_lines", "purchases"))
    run_ledger_stream(lines, purchases, masters, work, name).awaitTermination()
    # Without any input row no batch has run yet, and the ledger is empty.
    if snapshots.current_path(spark, name) is None:
        return _ledger(spark, source_dir)
    return follow_masters(masters, work, name).ledger


def monthly_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals kept current from the line and purchase streams."""
    from shoplens.streaming.ledger_stream import follow_masters, table_stream
    from shoplens.streaming.monthly_sales_stream import run_monthly_sales_stream

    ledger_name, monthly = (table_name(source_dir, n) for n in ("monthly_sales_stream_ledger", "monthly_sales_stream"))
    masters, work = _tables(spark, source_dir), _work_dir(spark, source_dir, "monthly_sales_stream_work")
    lines, purchases = (table_stream(spark, source_dir, n) for n in ("purchase_lines", "purchases"))
    run_monthly_sales_stream(lines, purchases, masters, work, ledger_name, monthly).awaitTermination()
    stored = snapshots.read_published(spark, monthly)
    if stored is None:
        return monthly_ledger_sales(spark, source_dir)
    refreshed = follow_masters(masters, work, ledger_name)
    if refreshed.mode == "unchanged":
        return stored
    return snapshots.publish(reports.monthly_ledger_sales(refreshed.ledger), monthly)


def answer_questions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer questions read as a stream, each query_id once; return all answers."""
    from shoplens.streaming.answer_stream import read_answers, run_answer_stream
    from shoplens.streaming.ledger_stream import table_stream

    t = _tables(spark, source_dir)
    vectors = _chunk_vectors(spark, source_dir)
    work = _work_dir(spark, source_dir, "answer_stream_work")
    query = run_answer_stream(table_stream(spark, source_dir, "shopper_questions"), lambda: vectors, t.product_captions, work)
    query.awaitTermination()
    return read_answers(spark, work)


def embed_captions_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored chunk vectors up to date, embedding only new or changed chunks."""
    return _chunk_vectors(spark, source_dir)


def full_build(spark: SparkSession, source_dir: str, age_bands_file: str | None = None) -> DataFrame:
    """Build and store every model in dependency order; one summary row per stored table.

    ``age_bands_file`` is a CSV file of age bands that the ledger uses instead of its own.
    """
    from shoplens.plans.build import build_all
    from shoplens.sources.lookups import age_bands_from_csv

    bands = age_bands_from_csv(spark, age_bands_file) if age_bands_file else None
    return build_all(_tables(spark, source_dir), lambda name: table_name(source_dir, name), bands=bands)


def repeat_buyer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.repeat_buyer_rate(_tables(spark, source_dir).purchases)


def category_revenue_by_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.category_revenue_by_depth(ledger.ledger_lines(t, columns=["category_id", "total_price"]), t.categories)


def frequently_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return baskets.frequently_bought_together(t.purchase_lines, t.purchases, t.products)


def price_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return baskets.price_change_events(t.purchase_lines, t.purchases, t.products)


def buyer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return baskets.buyer_recommendations(t.purchase_lines, t.purchases, t.buyers, t.products)


def listing_category_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return suggestions.listing_category_suggestions(t.products, t.categories)


def search_quality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search for every captioned listing by its own name, against the stored chunk vectors."""
    t = _tables(spark, source_dir)
    return search.search_quality_check(t.products, t.product_captions, _chunk_vectors(spark, source_dir))


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.price_elasticity(_ledger(spark, source_dir, *demand.ELASTICITY_COLUMNS))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return demand.demand_forecast(t.purchase_lines, t.purchases, t.products)


def anonymous_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the ledger for outsiders; the secret behind its buyer codes is not kept."""
    return _publisher(source_dir)(release.anonymous_ledger(_ledger(spark, source_dir)), "anonymous_ledger")


def cross_store_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return matching.cross_store_prices(t.products, t.purchase_lines, t.purchases)


def hybrid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search captions by wording, and by the stored chunk vectors."""
    t = _tables(spark, source_dir)
    vectors = search.embed_questions(t.shopper_questions)
    return hybrid.hybrid_search(t.shopper_questions, vectors, t.product_captions, _chunk_vectors(spark, source_dir))
