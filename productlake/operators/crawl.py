"""Replay crawl runs from their fetched pages: catalog traversal, capped product lists and review pagination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.shop import review_time
from productlake.operators.extraction import extract_department_links
from productlake.operators.increments import (
    DEFAULT_REVIEW_LIMIT,
    IS_FRESH,
    get_reachable_pages,
)
from productlake.operators.keyed import lookup_join, union_all
from productlake.operators.ordered import OrderedGroups, running_sum
from productlake.operators.traversal import PAGE_KEY, compute_link_distances

TRAVERSAL_KEY = ["run_id", "seed"]
DEFAULT_MAX_PRODUCTS = 50
# A null limit in the runs table means "use the default", so "unlimited" is encoded as the maximum 32-bit integer.
NO_LIMIT = 2**31 - 1
# Product pages are parsed in rounds: first FIRST_TURN_CAPS times the catalog's cap, then growing by WIDENING per round.
FIRST_TURN_CAPS, WIDENING = 2, 4


def with_default_options(runs: DataFrame) -> DataFrame:
    """Fill null run options with their defaults."""
    defaults = dict(
        max_products=DEFAULT_MAX_PRODUCTS,
        review_limit=DEFAULT_REVIEW_LIMIT,
        sort_newest=True,
        with_reviews=True,
    )
    return runs.fillna(defaults)


def number_catalog_pages(catalogs: DataFrame) -> DataFrame:
    """Return (run_id, first_url, depth, page_url, entries) along each chain starting at a page with no inbound link."""
    link_targets = catalogs.selectExpr("run_id", "next_url AS url").distinct()
    seeds = catalogs.join(link_targets, PAGE_KEY, "left_anti").selectExpr(
        "run_id", "url AS seed"
    )
    page_entries = catalogs.select(*PAGE_KEY, "entries")
    return lookup_join(
        compute_link_distances(catalogs, seeds), page_entries, PAGE_KEY, "inner"
    ).selectExpr(
        "run_id", "seed AS first_url", "hops AS depth", "url AS page_url", "entries"
    )


def compute_crawl_depths(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return (run_id, url, hops) per page, following ``next_url`` and ``other_urls``; hops is null if unreachable."""
    distances = compute_link_distances(
        pages, runs.selectExpr("run_id", "start_url AS seed")
    )
    return (
        pages.select(*PAGE_KEY)
        .distinct()
        .join(distances.drop("seed"), PAGE_KEY, "left")
    )


def get_catalogs_to_crawl(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return (run_id, catalog_url, seed, max_products) for each catalog in a run's scope; seed is its first page.

    A site run covers the departments on its home page; a catalog run covers its start page. A run with
    ``sort_newest`` starts at the catalog's newest-first link and skips catalogs that have none.
    """
    return (
        _get_catalogs_in_scope(runs, pages)
        .join(pages.filter("page_kind = 'catalog'"), PAGE_KEY)
        .selectExpr(
            "run_id",
            "url AS catalog_url",
            "IF(sort_newest, newest_url, url) AS seed",
            "max_products",
        )
        .filter("seed IS NOT NULL")
    )


def _get_catalogs_in_scope(runs: DataFrame, pages: DataFrame) -> DataFrame:
    run_cols = ["run_id", "sort_newest", "max_products"]
    start_pages = runs.withColumnRenamed("start_url", "url")
    home_pages = pages.filter("page_kind = 'home'").join(
        start_pages.filter("run_kind = 'site'"), PAGE_KEY
    )
    departments = (
        extract_department_links(home_pages, *run_cols)
        .selectExpr(*run_cols, "department_url AS url")
        .distinct()
    )
    return departments.union(
        start_pages.filter("run_kind = 'catalog'").select(*run_cols, "url")
    )


def get_reached_listings(
    runs: DataFrame, pages: DataFrame, catalogs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return (run_id, url) for every home or catalog page that a run starts at or follows a link to."""
    url_sources = (
        (runs, "start_url"),
        (_get_catalogs_in_scope(runs, pages), "url"),
        (catalogs, "seed"),
        (entries, "next_url"),
    )
    return union_all(
        df.selectExpr("run_id", f"{url_col} AS url") for df, url_col in url_sources
    ).distinct()


def get_crawled_catalog_entries(catalogs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return (run_id, seed, hops, page_url, next_url, place, url) for each entry on the pages a traversal visits.

    A traversal stops before a page that is missing, has no entries or was already visited.
    """
    listings = pages.filter("page_kind = 'catalog' AND array_size(entries) > 0").select(
        *PAGE_KEY, "next_url", "entries"
    )
    visited = lookup_join(
        compute_link_distances(listings, catalogs.select("run_id", "seed").distinct()),
        listings,
        PAGE_KEY,
        "inner",
    )
    visited = visited.withColumnRenamed("url", "page_url")
    return visited.selectExpr(
        "run_id",
        "seed",
        "hops",
        "page_url",
        "next_url",
        "posexplode(entries) AS (place, url)",
    )


def assign_parse_rounds(catalogs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``turn``, the zero-based round in which an entry's page is parsed if its traversal still needs products."""
    numbered = OrderedGroups(entries, TRAVERSAL_KEY, ["hops", "place"]).running(
        entries, before={"earlier": running_sum()}
    )
    caps = (
        catalogs.groupBy(*TRAVERSAL_KEY)
        .agg(F.expr("max(max_products) AS cap"))
        .filter("cap > 0")
    )
    round_expr = f"greatest(floor(log({WIDENING}, earlier / cap / {FIRST_TURN_CAPS})) + 1, 0) AS turn"
    return lookup_join(numbered, caps, TRAVERSAL_KEY, "inner").selectExpr(
        *entries.columns, "cap", round_expr
    )


def get_unfinished_traversals(
    queue: DataFrame, products: DataFrame, current_round: int
) -> DataFrame:
    """Return the ``assign_parse_rounds`` rows after ``current_round`` for traversals still short of ``products``."""
    matched = lookup_join(
        queue.filter(f"turn <= {current_round}"),
        products.select(*PAGE_KEY),
        PAGE_KEY,
        "left_semi",
    )
    completed = (
        matched.groupBy(*TRAVERSAL_KEY, "cap")
        .count()
        .filter("count >= cap")
        .select(*TRAVERSAL_KEY)
    )
    return lookup_join(
        queue.filter(f"turn > {current_round}"), completed, TRAVERSAL_KEY, "left_anti"
    )


def get_listed_products(
    catalogs: DataFrame, entries: DataFrame, products: DataFrame
) -> DataFrame:
    """Return (run_id, catalog_url, seq, page_url, url) for the first ``max_products`` entries of each traversal.

    An entry only counts towards the cap if it is among the run's ``products``.
    """
    traversals = OrderedGroups(entries, TRAVERSAL_KEY, ["hops", "place"])
    valid_entries = lookup_join(
        entries, products.select(*PAGE_KEY), PAGE_KEY, "left_semi"
    )
    numbered = traversals.running(valid_entries, before={"earlier": running_sum()})
    return (
        lookup_join(numbered, catalogs, TRAVERSAL_KEY, "inner")
        .filter("earlier < max_products")
        .selectExpr(
            "run_id",
            "catalog_url",
            "CAST(earlier + 1 AS int) AS seq",
            "page_url",
            "url",
        )
    )


def filter_valid_product_pages(pages: DataFrame) -> DataFrame:
    """Return the item pages that contain a product and have an item ID."""
    return pages.filter("page_kind = 'item' AND has_root AND item_id IS NOT NULL")


def get_crawled_review_pages(
    visits: DataFrame, pages: DataFrame, watermarks: DataFrame, stop_early: bool
) -> DataFrame:
    """Return the review pages each visit reads before reaching its page limit or a page with no reviews.

    With ``stop_early``, a page with no new reviews also ends the visit. ``visits`` has one (run_id, url, item_id,
    review_limit) row per visited product. The returned pages carry the visit's item_id.
    """
    with_watermarks = lookup_join(
        visits.select(*PAGE_KEY, "item_id", "review_limit"), watermarks, ["item_id"]
    )
    latest_review_time = F.array_max(F.transform("reviews.time_text", review_time))
    eligible_pages = (
        lookup_join(pages.drop("item_id"), with_watermarks, PAGE_KEY, "inner")
        .withColumn("post_timestamp", latest_review_time)
        .filter(IS_FRESH if stop_early else "array_size(reviews) > 0")
    )
    return get_reachable_pages(
        eligible_pages,
        OrderedGroups(pages, PAGE_KEY, ["page_no"]),
        "has_next",
        "review_limit",
    )


def summarise_review_pagination(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return pages read, reviews read and the pagination stop reason per run and product, up to the run's limit."""
    limits = runs.select("run_id", "review_limit")
    pages = lookup_join(attempts, limits, ["run_id"]).fillna(
        {"review_limit": DEFAULT_REVIEW_LIMIT}
    )
    # Null out unreachable pages instead of filtering them, so a visit that reads no pages still produces a row.
    page_expr = "IF(NOT is_empty AND page_no >= 0 AND page_no < review_limit, struct(page_no, review_count, has_next), NULL)"
    visits = pages.groupBy(*PAGE_KEY, "review_limit").agg(
        F.expr(f"sort_array(collect_list({page_expr})) AS pages")
    )
    continue_flags = "transform(pages, (page, place) -> page.page_no = place AND page.review_count > 0 AND page.has_next)"
    stop_reason = """CASE
        WHEN stop >= review_limit THEN 'limit'
        WHEN NOT get(pages, stop).page_no <=> stop THEN 'missing'
        WHEN get(pages, stop).review_count = 0 THEN 'empty'
        ELSE 'last' END"""
    return (
        visits.selectExpr(
            "*",
            f"CAST(array_position(array_append({continue_flags}, false), false) - 1 AS int) AS stop",
        )
        .selectExpr("*", f"{stop_reason} AS stop_reason")
        .selectExpr("*", "stop + IF(stop_reason = 'last', 1, 0) AS pages_read")
        .selectExpr(
            *PAGE_KEY,
            "pages_read",
            "aggregate(slice(pages, 1, pages_read), 0L, (total, page) -> total + page.review_count) AS reviews_read",
            "stop_reason",
        )
    )
