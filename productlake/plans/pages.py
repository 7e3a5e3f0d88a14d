"""Queries that extract data from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.functions.text import decimal_number, whole_number
from productlake.jobs import pages as page_jobs
from productlake.operators import extraction, monitoring
from productlake.operators.pages import parse_distinct_pages
from productlake.operators.records import with_currency_code
from productlake.sources.feeds import Dataset, read_pages
from productlake.sources.store import Store
from productlake.sources.tables import QUARANTINED_PAGES


def extract_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department name and URL in home page menus, with its fetch count and last-seen time.

    Departments that only duplicate other catalogs are excluded.
    """
    home_pages = parse_distinct_pages(Dataset(spark, data_dir).shop_pages, "home")
    return (
        extraction.extract_department_links(home_pages, "fetched_at")
        .groupBy("department_name", F.expr("department_url AS url"))
        .agg(F.expr("count(*) AS fetches"), F.expr("max(fetched_at) AS last_seen_at"))
    )


def extract_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product link in each catalog fetch, numbered in page order, with the id from its URL."""
    entries = extraction.catalog_entries(
        parse_distinct_pages(Dataset(spark, data_dir).fetches, "catalog"),
        "fetch_id",
        "url",
    )
    return entries.selectExpr(
        "fetch_id", "entry_no", "url AS page_url", "item_url", "item_id"
    )


def extract_catalog_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-page URL and the newest-first sort URL of each non-empty catalog fetch."""
    catalog_pages = parse_distinct_pages(
        Dataset(spark, data_dir).fetches.filter("html <> ''"), "catalog"
    )
    return catalog_pages.select("fetch_id", "next_url", "has_sort_box", "newest_url")


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed product fields of each item fetch that contains a product.

    A missing element yields null and an empty one ''. Values are not yet truncated to the store's column widths.
    """
    return extraction.extract_product_records(
        parse_distinct_pages(Dataset(spark, data_dir).fetches, "item")
    ).select(
        F.expr("scrape_id AS fetch_id"),
        "item_id",
        "item_url",
        "item_name",
        "description",
        "brand",
        decimal_number("rating").alias("rating"),
        whole_number("customer_reviews_count").alias("customer_reviews_count"),
        whole_number("customer_answer_count").alias("customer_answer_count"),
    )


def extract_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item fetch and category tier, parsed from the page's breadcrumbs.

    Breadcrumbs without an id are skipped. If no granular category remains, the deepest remaining one is the fallback.
    """
    return extraction.explode_category_tiers(
        parse_distinct_pages(Dataset(spark, data_dir).fetches, "item").filter(
            "has_root"
        ),
        "fetch_id",
    )


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, symbol, currency code and advertised discount of each item fetch with a price element."""
    data = Dataset(spark, data_dir)
    records = extraction.extract_product_records(
        parse_distinct_pages(data.fetches, "item").filter("product.price IS NOT NULL")
    )
    return with_currency_code(records, data.currency_symbols).select(
        F.expr("scrape_id AS fetch_id"),
        "price",
        "currency_symbol",
        "currency_type",
        whole_number("discount", "double").alias("discount_percentage"),
    )


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review in each review fetch, with its text blocks concatenated and its timestamp parsed."""
    return extraction.review_records(
        parse_distinct_pages(Dataset(spark, data_dir).fetches, "review")
    ).select(
        F.expr("scrape_id AS fetch_id"),
        "review_no",
        "item_id",
        "user_id",
        "user_name",
        "review_title",
        whole_number("review_rating", max_digits=9).alias("review_rating"),
        "review_attributes",
        "review_text",
        "post_timestamp",
    )


def parse_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time string on review pages with its count and parsed timestamp.

    A frequent string that parses to null indicates a format the parser does not support yet.
    """
    return monitoring.profile_review_time_formats(Dataset(spark, data_dir).fetches)


def discover_linked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product or category id linked from any page, with its counts and whether it is in the store."""
    data = Dataset(spark, data_dir)
    return monitoring.summarise_linked_ids(data.fetches, data.products, data.categories)


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fill rate of each field on product pages. A sudden drop indicates a markup change."""
    return monitoring.compute_fill_rates(Dataset(spark, data_dir).fetches)


def ingest_page_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fetches that returned the requested page, partitioned by kind and date, and quarantine the rest.

    Returns each fetch's status and flags the attempt that is used as its run's page.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    # Partition by date to avoid small files: each task writes one file per date it holds.
    fetches_by_date = read_pages(
        spark, data.path("shop_pages"), key=F.col("fetched_at").cast("date")
    )
    page_jobs.ingest(store, fetches_by_date, "ingest")
    return page_jobs.build_ingest_report(store)


def quarantine_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the fetches into loadable and quarantined, and return the latter with their first failure reason."""
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    page_jobs.screen(store, data.fetches, "screening")
    return store.read(QUARANTINED_PAGES).select(
        "fetch_id", "url", "page_kind", "reason"
    )
