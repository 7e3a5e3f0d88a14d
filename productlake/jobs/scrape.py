"""Load the fetched pages of site, catalog and single-product scrape runs into the store.

The fetcher downloads more pages than a run needs. These jobs replay each run with its own options, so only the
products within its product limit and the reviews within its page limit are loaded. A limit of ``None`` means
unlimited. Home and catalog pages are parsed first, then product pages until the limits are reached, then the review
pages of the selected products. Pages are filtered and parsed in the scan stage, so no HTML is shuffled beforehand.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.shop import extract_price_amount, extract_currency_symbol
from productlake.jobs.load import Load
from productlake.jobs.pages import (
    HTML_IF_INVALID_EXPR,
    page_load,
    quarantine_invalid_pages,
)
from productlake.operators import crawl
from productlake.operators.crawl import DEFAULT_MAX_PRODUCTS
from productlake.operators.extraction import extract_product_records, review_records
from productlake.operators.increments import DEFAULT_REVIEW_LIMIT, IS_FRESH
from productlake.operators.keyed import (
    count_by,
    lookup_join,
    split_by_bloom_filter,
    union_all,
    with_exists_flag,
)
from productlake.operators.pages import IS_COMPLETE, get_latest_attempts, parse_pages
from productlake.operators.records import with_currency_code
from productlake.operators.traversal import PAGE_KEY
from productlake.session import run_in_parallel, small_batches
from productlake.sources.feeds import CRAWL_RUN_COLUMNS
from productlake.sources.files import Scratch, materialize
from productlake.sources.store import Store
from productlake.sources.tables import PRICES, PRODUCTS, REVIEWS

# Parsed columns to retain for each page kind.
_COLUMNS_BY_PAGE_KIND = {
    "home": ("menu_links",),
    "catalog": ("entries", "next_url", "newest_url"),
    "item": ("item_url", "item_id", "category_path", "product"),
    "review": ("reviews", "has_next"),
}


def scrape_site(
    store: Store,
    fetches: DataFrame,
    symbols: DataFrame,
    load_id: str,
    home_url: str,
    max_products: int | None = DEFAULT_MAX_PRODUCTS,
    review_limit: int | None = DEFAULT_REVIEW_LIMIT,
    sort_newest: bool = True,
) -> DataFrame:
    """Load up to ``max_products`` products per department, treating all ``fetches`` as one run."""
    run_inputs = _build_single_run(
        fetches,
        "site",
        home_url,
        max_products=max_products,
        review_limit=review_limit,
        sort_newest=sort_newest,
    )
    return load_catalog_runs(store, *run_inputs, symbols, load_id).drop("run_id")


def scrape_catalog(
    store: Store,
    fetches: DataFrame,
    symbols: DataFrame,
    load_id: str,
    catalog_url: str,
    max_products: int | None = DEFAULT_MAX_PRODUCTS,
    review_limit: int | None = DEFAULT_REVIEW_LIMIT,
    sort_newest: bool = True,
) -> DataFrame:
    """Load up to ``max_products`` products from one catalog, treating all ``fetches`` as one run."""
    run_inputs = _build_single_run(
        fetches,
        "catalog",
        catalog_url,
        max_products=max_products,
        review_limit=review_limit,
        sort_newest=sort_newest,
    )
    return load_catalog_runs(store, *run_inputs, symbols, load_id).drop("run_id")


def scrape_item(
    store: Store,
    fetches: DataFrame,
    symbols: DataFrame,
    load_id: str,
    item_url: str,
    with_reviews: bool = True,
    review_limit: int | None = DEFAULT_REVIEW_LIMIT,
) -> DataFrame:
    """Load one product and optionally its new reviews, treating all ``fetches`` of its URL as one run."""
    run_inputs = _build_single_run(
        fetches.filter(F.col("url") == item_url),
        "item",
        item_url,
        with_reviews=with_reviews,
        review_limit=review_limit,
    )
    return load_item_runs(store, *run_inputs, symbols, load_id).drop("run_id")


def _build_single_run(
    fetches: DataFrame, run_kind: str, start_url: str, **options
) -> tuple[DataFrame, DataFrame]:
    """Return a one-row runs DataFrame with the given options, and the fetches assigned to that run."""
    limit_overrides = {
        limit: crawl.NO_LIMIT
        for limit in ("max_products", "review_limit")
        if options.get(limit) is None
    }
    values = dict(
        options, run_id=0, run_kind=run_kind, start_url=start_url, **limit_overrides
    )
    columns = {
        name: F.lit(values.get(name)).cast(sql_type)
        for name, sql_type in CRAWL_RUN_COLUMNS.items()
    }
    run = fetches.sparkSession.range(1, numPartitions=1).withColumns(columns).drop("id")
    return run, fetches.withColumn("run_id", columns["run_id"])


def load_catalog_runs(
    store: Store, runs: DataFrame, fetches: DataFrame, symbols: DataFrame, load_id: str
) -> DataFrame:
    """Load a batch of site and catalog runs, and return the products each run selected from each catalog.

    Runs are independent: all are evaluated against the state of the store before this load.
    """
    load, runs = page_load(store, load_id), crawl.with_default_options(runs)
    with Scratch(store.spark) as scratch:
        traversal, _ = run_in_parallel(
            store.spark,
            lambda: _traverse_catalogs(runs, fetches, scratch),
            store.marks.settle,
        )
        listings, catalogs, entries = traversal
        items = _parse_items_up_to_limit(
            fetches, scratch.hold(crawl.assign_parse_rounds(catalogs, entries)), scratch
        )
        products = crawl.filter_valid_product_pages(items)
        listed_products = scratch.hold(
            crawl.get_listed_products(catalogs, entries, products)
        )
        visits = products.join(
            listed_products.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_semi"
        )
        _load_visits(load, visits, runs, fetches, symbols, [listings, items], scratch)
        report = lookup_join(
            listed_products,
            _build_visit_report(load, visits, symbols),
            PAGE_KEY,
            "inner",
        )
        return materialize(
            report.select(
                "run_id",
                "catalog_url",
                "seq",
                "page_url",
                "item_id",
                "price",
                "currency_type",
                "is_new",
            )
        )


def load_item_runs(
    store: Store, runs: DataFrame, fetches: DataFrame, symbols: DataFrame, load_id: str
) -> DataFrame:
    """Load a batch of single-product runs, and return each run's product and new review count.

    Runs are independent: all are evaluated against the state of the store before this load.
    """
    load = page_load(store, load_id)
    runs = crawl.with_default_options(runs)
    with Scratch(store.spark) as scratch:
        start_urls = runs.selectExpr("run_id", "start_url AS url")
        items, _ = run_in_parallel(
            store.spark,
            lambda: _parse_matching_fetches(fetches, start_urls, scratch, "item"),
            store.marks.settle,
        )
        visits = crawl.filter_valid_product_pages(items)
        reviews = _load_visits(load, visits, runs, fetches, symbols, [items], scratch)
        new_counts = (
            reviews.filter(IS_FRESH)
            .groupBy("run_id")
            .agg(F.expr("count(DISTINCT user_id) AS new"))
        )
        report = runs.join(
            _build_visit_report(load, visits, symbols), "run_id", "left"
        ).join(new_counts, "run_id", "left")
        return materialize(
            report.selectExpr(
                "run_id",
                "item_id",
                "price",
                "currency_type",
                "is_new",
                "nvl(new, 0) AS new_reviews",
            )
        )


def load_full_crawl(
    store: Store, runs: DataFrame, fetches: DataFrame, symbols: DataFrame, load_id: str
) -> None:
    """Load everything reachable from runs of any kind, ignoring their limits. Use this to backfill a new store.

    A visit is loaded only if its product page is complete, and its review pages are read without stopping early.
    """
    limit_overrides = dict.fromkeys(
        ("max_products", "review_limit"), F.lit(crawl.NO_LIMIT)
    )
    load = page_load(store, load_id)
    runs = crawl.with_default_options(runs.withColumns(limit_overrides))
    with Scratch(store.spark) as scratch:
        listings, _, entries = _traverse_catalogs(
            runs.filter("run_kind <> 'item'"), fetches, scratch
        )
        start_urls = runs.filter("run_kind = 'item'").selectExpr(
            "run_id", "start_url AS url"
        )
        items = _parse_matching_fetches(
            fetches, start_urls.union(entries.select(*PAGE_KEY)), scratch, "item"
        )
        visits = items.filter(IS_COMPLETE)
        _load_visits(
            load,
            visits,
            runs,
            fetches,
            symbols,
            [listings, items],
            scratch,
            stop_early=False,
        )


def get_product_totals(store: Store) -> DataFrame:
    """Return each stored product with its first-seen timestamp, price count and review count."""
    counts = count_by(
        "item_id", price_count=store.read(PRICES), review_count=store.read(REVIEWS)
    )
    return (
        store.read(PRODUCTS)
        .select("item_id", "first_seen_at")
        .join(counts, "item_id", "left")
        .fillna(0)
    )


def _parse_matching_fetches(
    fetches: DataFrame, keys: DataFrame, scratch: Scratch, *kinds: str
) -> DataFrame:
    """Parse and materialize each run's latest fetch attempt for the pages of the given kinds that match ``keys``."""
    candidates, _ = split_by_bloom_filter(fetches, keys)
    columns = [column for kind in kinds for column in _COLUMNS_BY_PAGE_KIND[kind]]
    attempts = get_latest_attempts(
        parse_pages(candidates, *kinds),
        "fault",
        HTML_IF_INVALID_EXPR,
        "has_root",
        *columns,
    )
    with small_batches(attempts.sparkSession):
        return scratch.hold(
            lookup_join(attempts, keys.distinct(), keys.columns, "left_semi")
        )


def _parse_items_up_to_limit(
    fetches: DataFrame, queue: DataFrame, scratch: Scratch
) -> DataFrame:
    """Parse each traversal's item pages in rounds of increasing size until enough are valid. No page is parsed twice.

    Every round scans the fetches, so a round that covers at least half of the remaining entries parses all of them.
    """
    remaining, items = queue, None
    for round_no in count():
        round_size, remaining_count = remaining.selectExpr(
            f"count_if(turn = {round_no})", "count(*)"
        ).first()
        is_last = 2 * round_size >= remaining_count
        page_keys = (
            remaining if is_last else remaining.filter(f"turn = {round_no}")
        ).select(*PAGE_KEY)
        if items is None:
            items = _parse_matching_fetches(fetches, page_keys, scratch, "item")
        elif remaining_count:
            unparsed_keys = scratch.hold(
                page_keys.distinct().join(items, PAGE_KEY, "left_anti")
            )
            items = items.unionByName(
                _parse_matching_fetches(fetches, unparsed_keys, scratch, "item")
            )
        if is_last:
            return items
        remaining = crawl.get_unfinished_traversals(
            queue, crawl.filter_valid_product_pages(items), round_no
        )


def _traverse_catalogs(
    runs: DataFrame, fetches: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the home and catalog pages the runs reach, the catalogs they crawl, and the entries in those catalogs."""
    listings = _parse_matching_fetches(
        fetches, runs.select("run_id"), scratch, "home", "catalog"
    )
    pages = listings.filter("NOT is_empty")
    catalogs = scratch.hold(crawl.get_catalogs_to_crawl(runs, pages))
    entries = scratch.hold(crawl.get_crawled_catalog_entries(catalogs, pages))
    return (
        listings.join(
            crawl.get_reached_listings(runs, pages, catalogs, entries),
            PAGE_KEY,
            "left_semi",
        ),
        catalogs,
        entries,
    )


def _load_visits(
    load: Load,
    visits: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    symbols: DataFrame,
    parsed_pages: list[DataFrame],
    scratch: Scratch,
    stop_early: bool = True,
) -> DataFrame:
    """Load the visited item pages and the review pages crawled by their runs, and return the review records.

    Invalid review pages and invalid pages in ``parsed_pages`` are quarantined.
    """

    def load_parent_tables() -> DataFrame:
        records = scratch.hold(extract_product_records(visits))
        load.add_parents(records)
        return records

    def extract_reviews() -> tuple[DataFrame, DataFrame]:
        review_visits = lookup_join(
            visits,
            runs.filter("with_reviews").select("run_id", "review_limit"),
            ["run_id"],
            "inner",
        )
        pages = _parse_matching_fetches(
            fetches, review_visits.select(*PAGE_KEY), scratch, "review"
        )
        crawled_pages = crawl.get_crawled_review_pages(
            review_visits, pages, load.marks(visits), stop_early
        )
        return pages, scratch.hold(review_records(crawled_pages, "run_id", "mark"))

    products, (review_pages, reviews) = run_in_parallel(
        load.store.spark, load_parent_tables, extract_reviews
    )
    run_in_parallel(
        load.store.spark,
        lambda: load.add_details(products, reviews.drop("mark"), symbols),
        lambda: quarantine_invalid_pages(
            load, union_all([*parsed_pages, review_pages])
        ),
    )
    return reviews


def _build_visit_report(load: Load, visits: DataFrame, symbols: DataFrame) -> DataFrame:
    visit_prices = visits.select(
        *PAGE_KEY,
        "item_id",
        extract_price_amount("product.price").alias("price"),
        extract_currency_symbol("product.price").alias("currency_symbol"),
    )
    existing_products = load.store.apart_from(
        PRODUCTS, load.load_id, needed=visits.select("item_id")
    )
    flagged = with_exists_flag(
        visit_prices,
        "item_id",
        load.store.for_lookup(PRODUCTS, existing_products),
        "item_id",
        "was_stored",
    )
    return with_currency_code(flagged, symbols).withColumn(
        "is_new", F.expr("NOT was_stored")
    )
