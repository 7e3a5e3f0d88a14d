"""Queries that load pages or records into a store and report on the resulting tables."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from productlake.jobs import deliveries, scrape, upkeep
from productlake.jobs import pages as page_jobs
from productlake.jobs.counts import counted, load_counts
from productlake.jobs.load import Load, backfill_by_month, build_monthly_report
from productlake.operators import records
from productlake.operators.keyed import union_all
from productlake.session import run_in_parallel
from productlake.sources.feeds import Dataset, read_pages
from productlake.sources.files import make_unique_path
from productlake.sources.store import Store
from productlake.sources.tables import (
    GRANULAR_CATEGORIES,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REVIEWS,
    CATEGORY_TABLES_BY_TIER,
    Table,
)


def _init_record_load(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Dataset, Store, Load]:
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    return data, store, Load(store, "records")


def _load_runs_of_kind(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_kind: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    load_runs = (
        scrape.load_item_runs if run_kind == "item" else scrape.load_catalog_runs
    )
    runs = data.crawl_runs.filter(f"run_kind = '{run_kind}'")
    return load_runs(
        Store.working_copy(data, out_dir),
        runs,
        data.fetches,
        data.currency_symbols,
        f"{run_kind}-runs",
    )


def scrape_site_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all full-site runs and return the products scraped per run and department.

    Each department on the home page is crawled as a separate catalog, subject to the run's limit. ``seq`` is the
    product's position in that crawl, and ``is_new`` is true if it was not already in the store.
    """
    run_products = _load_runs_of_kind(spark, data_dir, out_dir, "site")
    return run_products.selectExpr(
        "run_id", "catalog_url AS department_url", "seq", "item_id", "price", "is_new"
    )


def scrape_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all single-catalog runs and return the products scraped per run, in catalog order.

    Only entries with a parseable product page count towards a run's limit; duplicate entries each count.
    """
    return _load_runs_of_kind(spark, data_dir, out_dir, "catalog").drop("catalog_url")


def scrape_item_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all single-product runs and return one row per run with its product, price and new reviews.

    Review pages are read from the first until the run's limit, a missing page, or a page with nothing newer than the
    stored reviews. A run whose product page is missing or unparseable has nulls.
    """
    return _load_runs_of_kind(spark, data_dir, out_dir, "item").drop("currency_type")


def build_store_from_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate an empty store with all products and reviews reachable from the runs, ignoring run limits.

    Returns each product's first-seen time and its price and review counts.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir or make_unique_path(spark, "store"))
    scrape.load_full_crawl(
        store, data.crawl_runs, data.fetches, data.currency_symbols, "first-crawl"
    )
    return scrape.get_product_totals(store)


def load_fetched_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every item and review fetch, ignoring runs and limits, and count the rows added per product.

    A new product comes from its earliest fetch with a name and valid breadcrumbs. Prices and reviews are loaded for
    any product that is in the store by then.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    page_jobs.load_pages(
        store,
        read_pages(spark, data.path("shop_pages")),
        data.currency_symbols,
        "pages",
    )
    return page_jobs.count_added_rows_per_product(store, "pages")


def scrape_and_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fetched pages in monthly batches, tagging languages after each, and return the added reviews.

    ``mark`` is the product's high-water mark (latest review time) before that month's run; only later reviews load.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    deliveries.run_monthly_deliveries(store, data.shop_pages, data.currency_symbols)
    return deliveries.get_monthly_reviews(store)


def count_loaded_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both record feeds and return write-time counts of rows added per table and rejected per reason."""
    data, store, load = _init_record_load(spark, data_dir, out_dir)
    with counted(store, load.load_id):
        load.run(data.scraped_products, data.scraped_reviews, data.currency_symbols)
    return load_counts(store, load.load_id)


def load_scraped_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both record feeds as one batch and return the existing and added row counts per table."""
    data, _, load = _init_record_load(spark, data_dir, out_dir)
    load.run(data.scraped_products, data.scraped_reviews, data.currency_symbols)
    return load.report()


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: backfill by month, stop between the last month's products and prices, and resume.

    The monthly counts are read back from the store and match those of an uninterrupted load.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    for progress in backfill_by_month(
        store, data.scraped_products, data.currency_symbols
    ):
        if progress.months_left == 0:
            break
    reopened_store = Store.working_copy(data, store.root)
    list(
        backfill_by_month(reopened_store, data.scraped_products, data.currency_symbols)
    )
    return build_monthly_report(reopened_store)


def create_and_import_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a namespace with the eight tables, import the exported data, and count imported and rejected rows.

    A row is rejected if its parent row is missing or was itself rejected.
    """
    root = out_dir or make_unique_path(spark, "store")
    store = Store(
        spark, root, namespace=f"shop_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    )
    upkeep.import_exported_tables(store, Dataset(spark, data_dir))
    return upkeep.build_import_report(store)


def compact_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_loads: int = 4
) -> DataFrame:
    """Simulate crash recovery: load a store in batches, stop a compaction after it writes its files, and resume.

    Returns a summary of each product's prices and reviews, read from the compacted tables.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir or make_unique_path(spark, "store"))

    def load_and_prepare_compaction(table: Table) -> None:
        for bucket in range(num_loads):
            bucket_rows = data.export_of(table).filter(
                f"pmod(xxhash64({table.key[0]}), {num_loads}) = {bucket}"
            )
            store.once(
                f"{table.name}-part-{bucket}",
                partial(store.insert, table, bucket_rows, f"part-{bucket}"),
            )
        store.prepare_compaction(table)

    run_in_parallel(
        spark,
        partial(load_and_prepare_compaction, PRICES),
        partial(load_and_prepare_compaction, REVIEWS),
    )
    reopened_store = Store(spark, store.root)
    upkeep.compact_tables(reopened_store, [PRICES, REVIEWS])
    return upkeep.summarize_product_history(reopened_store)


def shape_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product record, valid or not, to the product table's schema.

    Strings are truncated to the table's column widths, and unparseable numbers become null.
    """
    product_rows = records.build_product_rows(Dataset(spark, data_dir).scraped_products)
    return (
        product_rows.withColumnRenamed("source_id", "scrape_id")
        .drop("first_seen_at")
        .distinct()
    )


def merge_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert categories from valid scraped paths into their tier tables, and return existing and new categories.

    A new category takes its name, URL and parent from the earliest record that contains it.
    """
    data, store, load = _init_record_load(spark, data_dir, out_dir)
    load.add_categories(data.scraped_products)
    added_by_tier = [
        store.written(table).selectExpr("*", f"'{tier}' AS tier")
        for tier, table in CATEGORY_TABLES_BY_TIER.items()
    ]
    return union_all([data.categories, *added_by_tier]).selectExpr(
        "tier", *GRANULAR_CATEGORIES.columns, "load_id IS NOT NULL AS is_new"
    )


def merge_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a product table with the exported products plus any new scraped ones.

    A new product comes from its earliest valid record, identified by ``scrape_id``. Invalid records are quarantined.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir or make_unique_path(spark, "store"))
    store.insert(PRODUCTS, data.products, "export")
    load = Load(store, "records")
    validated = records.validate_products(data.scraped_products)
    run_in_parallel(
        spark, lambda: load.add_products(validated), lambda: load.quarantine(validated)
    )
    return store.read(PRODUCTS).selectExpr(
        "item_id",
        "source_id AS scrape_id",
        "first_seen_at",
        "item_name",
        "item_brand",
        "granular_cat_id",
    )


def merge_product_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link stored products to the stored categories they were scraped in, and return all links.

    Links are append-only, so a product that has moved is linked to both categories.
    """
    data, store, load = _init_record_load(spark, data_dir, out_dir)
    validated = records.validate_links(
        data.scraped_products, store.read(PRODUCTS), store.read(GRANULAR_CATEGORIES)
    )
    run_in_parallel(
        spark, lambda: load.add_links(validated), lambda: load.quarantine(validated)
    )
    return store.read(PRODUCT_CATEGORIES).selectExpr(
        "item_id", "category_id", "load_id IS NOT NULL AS is_new"
    )


def append_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each visit's price to its stored product's price history, and return the added rows.

    Unchanged prices are recorded too. A price of 0 is treated as missing, and unknown currency symbols are quarantined.
    """
    data, store, load = _init_record_load(spark, data_dir, out_dir)
    validated = records.validate_prices(
        data.scraped_products, data.currency_symbols, store.read(PRODUCTS)
    )
    run_in_parallel(
        spark, lambda: load.add_prices(validated), lambda: load.quarantine(validated)
    )
    return store.added_by(PRICES, load.load_id).selectExpr(
        "source_id AS scrape_id",
        "item_id",
        "price",
        "currency_type",
        "scrape_timestamp",
        "discount_percentage",
    )


def append_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append and return the scraped reviews that are newer than their product's latest stored review.

    A review scraped on several visits is deduplicated, keeping the earliest visit's version.
    """
    data, store, load = _init_record_load(spark, data_dir, out_dir)
    validated = records.validate_reviews(data.scraped_reviews, store.read(PRODUCTS))
    run_in_parallel(
        spark,
        lambda: load.add_reviews(validated),
        lambda: load.quarantine(reviews=validated),
    )
    return store.added_by(REVIEWS, load.load_id).drop(
        "review_id", "source_id", "scraped_at", "load_id"
    )


def readmit_quarantined_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load reviews before products, and return the reviews recovered from quarantine once their product exists."""
    data, store, load = _init_record_load(spark, data_dir, out_dir)
    validated = records.validate_reviews(data.scraped_reviews, data.products)
    run_in_parallel(
        spark,
        lambda: load.add_reviews(validated),
        lambda: load.quarantine(reviews=validated),
    )
    load.add_parents(data.scraped_products)
    recovered_reviews = upkeep.reprocess_quarantined_reviews(store, "readmission")
    return recovered_reviews.selectExpr(
        "item_id", "user_id", "source_id AS record_id", "review_text", "post_timestamp"
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate both record feeds without loading them, and return one row per record and violated rule.

    Invalid records are quarantined in full, along with counts per feed and reason.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    violations = upkeep.check_records(
        store,
        data.scraped_products,
        data.scraped_reviews,
        data.currency_symbols,
        "check",
    )
    return violations.selectExpr(
        "feed", "CAST(record_key AS bigint) AS source_id", "reason"
    )


def refresh_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest name, brand and rating into a separate table, and return that table.

    ``action`` indicates whether the latest record is a new product, differs from the stored values, or is
    unchanged.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    upkeep.refresh(store, data.scraped_products, "refresh")
    return upkeep.current_products(store)
