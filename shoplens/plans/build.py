"""Full build: every model in dependency order, data tests included.

Order:

1. the wide ledger (ledger rows plus helper keys) is written once; the
   27-column ledger is written as its projection, and the five data tests run
   on the written ledger;
2. ledger reports read the written ledger (and the subtree roll-up the wide
   one), so the ledger's joins run once per build;
3. catalogue models, then the order models (the monthly roll-up reads the
   written enriched orders), then the source checks;
4. chunk vectors are written, then questions are answered against them.

Models within a step do not depend on each other and run as concurrent Spark
jobs from a small thread pool, so the cluster works on several at once. Each
table is replaced as a whole version (see :mod:`shoplens.sources.snapshots`).
The result lists every written table with its row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.operators.hierarchy import full_paths
from shoplens.plans import activity, catalog, checks, ledger, orders, reports, search
from shoplens.sources import snapshots

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def build_all(
    tables, name: Callable[[str], str] = lambda n: n, threads: int = 4, bands: DataFrame | None = None
) -> DataFrame:
    """Build every model; models of one step run as up to ``threads`` concurrent Spark jobs.

    ``bands`` replaces the age bands of the ledger.
    """
    spark = tables.spark
    written: dict[str, DataFrame] = {}

    def put(model: str, make: Callable[[], DataFrame]) -> DataFrame:
        out = snapshots.publish(make(), name(model))
        written[model] = out
        return out

    def run_step(models: list[tuple[str, Callable[[], DataFrame]]]) -> None:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for future in [pool.submit(put, m, make) for m, make in models]:
                future.result()

    wide = put("ledger_wide", lambda: ledger.ledger_lines(tables, bands))
    led = put("purchase_ledger", lambda: wide.select(*ledger.LEDGER_COLUMNS))
    enriched_orders = orders.orders_with_customers(tables.shop_orders, tables.shop_customers)
    run_step(
        [
            ("ledger_data_tests", lambda: reports.ledger_data_tests(led, tables.purchase_lines)),
            ("ledger_duplicate_ids", lambda: reports.ledger_duplicate_ids(led)),
            ("monthly_ledger_sales", lambda: reports.monthly_ledger_sales(led)),
            ("category_sales", lambda: reports.category_sales(led)),
            ("region_age_sales", lambda: reports.region_age_sales(led)),
            ("site_store_sales", lambda: reports.site_store_sales(led)),
            ("discount_share_by_category", lambda: reports.discount_share_by_category(led)),
            ("discount_signal_agreement", lambda: reports.discount_signal_agreement(led)),
            ("top_discounted_product_keys", lambda: reports.top_discounted_product_keys(led)),
            ("top_products_per_category", lambda: reports.top_products_per_category(led)),
            ("buyer_purchase_summary", lambda: reports.buyer_purchase_summary(led)),
            ("discount_keyword_hits", lambda: reports.discount_keyword_hits(tables.products, led)),
            ("category_subtree_sales", lambda: reports.category_subtree_sales(wide, tables.categories)),
            ("latest_item_names", lambda: catalog.latest_item_names(tables.products)),
            ("renamed_product_pages", lambda: catalog.renamed_product_pages(tables.products)),
            ("product_identity_groups", lambda: catalog.product_identity_groups(tables.products)),
            ("category_full_paths", lambda: full_paths(tables.categories)),
            ("orders_with_customers", lambda: enriched_orders),
            ("shop_monthly_orders", lambda: orders.shop_monthly_orders(tables.shop_orders)),
            ("customer_order_summary", lambda: orders.customer_order_summary(tables.shop_orders, tables.shop_customers)),
            ("monthly_active_buyers", lambda: activity.monthly_active_buyers(tables.purchases)),
            ("monthly_email_counts", lambda: activity.monthly_email_counts(tables.purchases)),
            ("source_key_profile", lambda: checks.source_key_profile(tables)),
            ("source_relationship_orphans", lambda: checks.source_relationship_orphans(tables)),
            ("category_tree_anomalies", lambda: checks.category_tree_anomalies(tables.categories)),
            ("embedded_items", lambda: search.embed_caption_chunks(tables.product_captions)),
        ]
    )
    stored_orders = written["orders_with_customers"]
    vectors = written["embedded_items"]
    run_step(
        [
            ("monthly_order_sales", lambda: orders.monthly_order_sales(stored_orders)),
            ("monthly_sales_by_location", lambda: orders.monthly_sales_by_location(stored_orders)),
            (
                "answers",
                lambda: search.answer_questions(
                    tables.shopper_questions,
                    search.retrieve_items(search.embed_questions(tables.shopper_questions), vectors, tables.product_captions),
                ),
            ),
        ]
    )
    summary = [
        (step, model, df.count(), snapshots.current_path(spark, name(model)))
        for step, (model, df) in enumerate(written.items(), start=1)
    ]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
