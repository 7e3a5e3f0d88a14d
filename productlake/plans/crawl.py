"""Queries that reconstruct and audit crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from productlake.jobs.pages import publish_fetch_queue
from productlake.jobs.reports import publish_revisit_list
from productlake.operators import crawl, monitoring
from productlake.operators.keyed import union_all
from productlake.operators.pages import get_latest_attempts, parse_pages, run_pages
from productlake.operators.traversal import find_chain_ends
from productlake.sources.feeds import Dataset
from productlake.sources.files import materialize
from productlake.sources.store import Store


def walk_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's catalog pages with their depth along next links from every page with no inbound link.

    When chains merge, the shared pages are listed once per chain. There is no depth limit.
    """
    catalog_pages = run_pages(
        parse_pages(Dataset(spark, data_dir).fetches, "catalog"),
        "next_url",
        "array_size(entries) AS entries",
    )
    return crawl.number_catalog_pages(materialize(catalog_pages))


def catalog_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog page's remaining chain length within its run and its outcome: end, missing page or loop."""
    return find_chain_ends(
        materialize(
            run_pages(
                parse_pages(Dataset(spark, data_dir).fetches, "catalog"), "next_url"
            )
        )
    )


def walk_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review pagination per run and product: pages reached, reviews reached and the stop reason.

    Pagination stops at the run's limit, at a missing or empty page, or after the last page.
    """
    dataset = Dataset(spark, data_dir)
    review_pages = parse_pages(dataset.fetches, "review", review_texts=False)
    latest_attempts = get_latest_attempts(
        review_pages, "array_size(reviews) AS review_count", "has_next"
    )
    return crawl.summarise_review_pagination(latest_attempts, dataset.crawl_runs)


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest link distance from each run's start page to each of its home, catalog and item pages.

    The distance is null for pages that were fetched but are unreachable through the run's links.
    """
    dataset = Dataset(spark, data_dir)
    other_urls_expr = (
        "coalesce(menu_links.url, array_append(entries, newest_url)) AS other_urls"
    )
    listing_pages = run_pages(
        parse_pages(dataset.fetches, "home", "catalog"), "next_url", other_urls_expr
    )
    item_pages = (
        dataset.shop_pages.filter("page_kind = 'item' AND html <> ''")
        .select("run_id", "url")
        .distinct()
    )
    pages = union_all(
        [listing_pages.select("run_id", "url", "next_url", "other_urls"), item_pages]
    )
    return crawl.compute_crawl_depths(materialize(pages), dataset.crawl_runs)


def fetch_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the crawl frontier: linked pages that no run has fetched with content.

    Each row includes the number of referring pages and failed attempts to help the fetcher prioritise.
    """
    dataset = Dataset(spark, data_dir)
    return publish_fetch_queue(
        Store.working_copy(dataset, out_dir), dataset.fetches, "frontier"
    )


def catalog_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the products on each recrawled catalog page as added, removed, moved or unchanged."""
    return monitoring.detect_listing_changes(Dataset(spark, data_dir).fetches)


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crawl run: total, empty and unparseable fetches, and the products and reviews found."""
    dataset = Dataset(spark, data_dir)
    return monitoring.build_run_report(dataset.fetches, dataset.crawl_runs)


def plan_product_revisits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all products for the next crawl by the expected price changes and new reviews since their last visit.

    The list is written for the fetcher, with each product's URL and the timestamp of its latest stored review.
    """
    store = Store.working_copy(Dataset(spark, data_dir), out_dir)
    return publish_revisit_list(store, "revisits").drop("item_url", "newest_review_at")
