"""Jobs that process fetched pages as they arrive, regardless of their crawl run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.shop import extract_price_amount
from productlake.jobs.load import Load
from productlake.operators.extraction import extract_product_records, review_records
from productlake.operators.increments import IS_FRESH
from productlake.operators.keyed import (
    count_by,
    lookup_join,
    split_by_bloom_filter,
    union_all,
)
from productlake.operators.monitoring import frontier
from productlake.operators.pages import check_page_kinds, parse_pages
from productlake.session import run_in_parallel, small_batches
from productlake.sources.files import Scratch, materialize
from productlake.sources.store import Store
from productlake.sources.tables import (
    FETCH_COLUMNS,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    QUARANTINED_PAGES,
    REVIEWS,
    Table,
)

CLEAN_PAGES = Table(
    "clean_pages",
    dict(FETCH_COLUMNS, fetch_date="date"),
    key=("fetch_id",),
    derived=dict(fetch_date="CAST(fetched_at AS date)"),
    partition_by=("page_kind", "fetch_date"),
)
QUARANTINED_FETCHES = Table(
    "quarantined_fetches",
    dict(FETCH_COLUMNS, status="string", other_kind="string"),
    key=("fetch_id",),
)
LOADABLE_PAGES = Table(
    "loadable_pages", FETCH_COLUMNS, key=("fetch_id",), bucket_by=("fetch_id",)
)
FETCHED_PRODUCTS = Table(
    "fetched_products", dict(item_id="string"), key=("load_id", "item_id")
)
FETCH_QUEUE = Table(
    "fetch_work_list",
    dict(
        url="string",
        page_kind="string",
        referrers="bigint",
        last_linked_at="timestamp_ntz",
        failed_fetches="bigint",
    ),
    key=("load_id", "url", "page_kind"),
)

# After parsing, the HTML is only needed for pages that will be quarantined.
HTML_IF_INVALID_EXPR = "IF(fault IS NULL, NULL, html) AS html"
_IS_USABLE = "has_root AND item_id IS NOT NULL"


def page_load(store: Store, load_id: str) -> Load:
    """Create a ``Load`` for records extracted from pages."""
    return Load(store, load_id, product_feed="item_pages", review_feed="review_pages")


def quarantine_invalid_pages(load: Load, pages: DataFrame) -> None:
    """Write the parsed pages that failed validation to the quarantine table, including their HTML."""
    invalid_pages = (
        pages.filter("fault IS NOT NULL")
        .selectExpr(*FETCH_COLUMNS, "fault AS reason")
        .distinct()
    )
    load.store.insert(QUARANTINED_PAGES, invalid_pages, load.load_id)


def parse_product_pages(
    fetches: DataFrame, scratch: Scratch, item_reviews: bool = False
) -> DataFrame:
    """Parse item and review fetches once into a scratch table. Duplicates are kept, since every write deduplicates."""
    pages = parse_pages(fetches, "item", "review", item_reviews=item_reviews)
    with small_batches(pages.sparkSession):
        return scratch.hold(pages.selectExpr("* EXCEPT (html)", HTML_IF_INVALID_EXPR))


def load_pages(
    store: Store, fetches: DataFrame, symbols: DataFrame, load_id: str
) -> None:
    """Load every item and review fetch that has its root element and an item id."""
    with Scratch(store.spark) as scratch:
        _load_parsed_pages(
            page_load(store, load_id),
            parse_product_pages(fetches, scratch),
            symbols,
            scratch,
        )


def load_pages_with_reviews(
    store: Store, fetches: DataFrame, symbols: DataFrame, load_id: str
) -> DataFrame:
    """Like ``load_pages``, but also load the reviews embedded in product pages and return a report row per such page.

    ``new_reviews`` counts the reviews newer than the product's watermark before this load. If there are any and
    the page has a next button, later pages may contain more, and ``fetch_more`` signals this to the fetcher.
    """
    load = page_load(store, load_id)
    with Scratch(store.spark) as scratch:
        pages = parse_product_pages(fetches, scratch, item_reviews=True)
        reviews = _load_parsed_pages(load, pages, symbols, scratch)
        new_reviews = lookup_join(reviews, load.marks(reviews), ["item_id"]).filter(
            IS_FRESH
        )
        counts = new_reviews.groupBy(F.col("scrape_id").alias("fetch_id")).agg(
            F.expr("count(DISTINCT user_id) AS new")
        )
        item_pages = pages.filter(f"page_kind = 'item' AND {_IS_USABLE}").withColumn(
            "price", extract_price_amount("product.price")
        )
        item_pages = item_pages.selectExpr(
            "fetch_id",
            "item_id",
            "price",
            "bigint(size(reviews)) AS reviews_shown",
            "has_next",
        )
        report = (
            item_pages.distinct()
            .join(counts, "fetch_id", "left")
            .selectExpr(
                "* EXCEPT (has_next, new)",
                "coalesce(new, 0) AS new_reviews",
                "new IS NOT NULL AND has_next AS fetch_more",
            )
        )
        return materialize(report)


def _load_parsed_pages(
    load: Load, pages: DataFrame, symbols: DataFrame, scratch: Scratch
) -> DataFrame:
    """Load the records in parsed pages and return the reviews, which are exploded while parent tables are written."""
    usable_pages = pages.filter(_IS_USABLE)
    products = extract_product_records(usable_pages)
    reviews, *_ = run_in_parallel(
        load.store.spark,
        lambda: scratch.hold(review_records(usable_pages)),
        lambda: load.add_parents(products),
        lambda: quarantine_invalid_pages(load, pages),
        lambda: load.store.insert(
            FETCHED_PRODUCTS, usable_pages.select("item_id").distinct(), load.load_id
        ),
        load.store.marks.settle,
    )
    load.add_details(products, reviews, symbols)
    return reviews


def count_added_rows_per_product(store: Store, load_id: str) -> DataFrame:
    """Return each stored product seen by a page load, with whether it is new and the counts of rows added for it."""
    counts = count_by(
        "item_id",
        seen=store.added_by(FETCHED_PRODUCTS, load_id),
        links_added=store.added_by(PRODUCT_CATEGORIES, load_id),
        prices_added=store.added_by(PRICES, load_id),
        reviews_added=store.added_by(REVIEWS, load_id),
    )
    products = store.read(PRODUCTS).select(
        "item_id",
        F.equal_null("load_id", F.lit(load_id)).alias("is_new"),
        "granular_cat_id",
    )
    return products.join(counts.drop("seen"), "item_id")


def ingest(store: Store, fetches: DataFrame, load_id: str) -> None:
    """Write each fetch once: to the clean pages if it is the requested page kind, else to quarantine with its status."""
    dates = fetches.select(F.col("fetched_at").cast("date").alias("day"))
    in_date_range = F.col("fetch_date").between(
        dates.agg(F.min("day")).scalar(), dates.agg(F.max("day")).scalar()
    )
    ids = fetches.select("fetch_id")
    new_fetches = get_new_fetches(
        fetches,
        store.read(CLEAN_PAGES, ids).filter(in_date_range),
        store.read(QUARANTINED_FETCHES, ids),
    )
    with small_batches(new_fetches.sparkSession):
        store.append_divided(
            check_page_kinds(new_fetches),
            "status = 'ok'",
            CLEAN_PAGES,
            QUARANTINED_FETCHES,
            load_id,
        )


def build_ingest_report(store: Store) -> DataFrame:
    """Return every ingested fetch with its status and whether it is the latest non-empty fetch of its page in its run."""
    fetches = union_all(
        [
            store.read(CLEAN_PAGES).selectExpr("*", "'ok' AS status"),
            store.read(QUARANTINED_FETCHES),
        ]
    )
    fetches = fetches.withColumn("page", F.expr("coalesce(string(page_no), '')"))
    page_key = ["run_id", "url", "page_kind", "page"]
    latest_fetches = (
        fetches.filter("status <> 'empty'")
        .groupBy(*page_key)
        .agg(F.expr("max(struct(fetched_at, fetch_id)) AS current"))
    )
    return lookup_join(fetches, latest_fetches, page_key).selectExpr(
        "fetch_id",
        "page_kind",
        "CAST(fetched_at AS date) AS fetch_date",
        "status",
        "other_kind",
        "fetch_id <=> current.fetch_id AS is_current",
    )


def screen(store: Store, fetches: DataFrame, load_id: str) -> None:
    """Write each fetch once: to the loadable pages if it is valid, else to quarantine with its first failure reason."""
    ids = fetches.select("fetch_id")
    new_fetches = get_new_fetches(
        fetches, store.read(LOADABLE_PAGES, ids), store.read(QUARANTINED_PAGES, ids)
    )
    validated = parse_pages(new_fetches, review_texts=False).selectExpr(
        *FETCH_COLUMNS, "fault AS reason"
    )
    with small_batches(new_fetches.sparkSession):
        store.append_divided(
            validated, "reason IS NULL", LOADABLE_PAGES, QUARANTINED_PAGES, load_id
        )


def get_new_fetches(fetches: DataFrame, *existing_tables: DataFrame) -> DataFrame:
    """Deduplicate fetches and drop those already in any of ``existing_tables``.

    Duplicate and existing fetches are detected by id alone, so only those candidates are shuffled with their HTML.
    """
    counts = count_by(
        "fetch_id",
        arriving=fetches,
        filed=union_all(table.select("fetch_id") for table in existing_tables),
    )
    duplicate_ids = counts.filter("arriving > 0 AND arriving + filed > 1")
    possible_duplicates, new_fetches = split_by_bloom_filter(
        fetches, duplicate_ids.select("fetch_id")
    )
    not_stored = possible_duplicates.join(
        duplicate_ids.filter("filed > 0"), "fetch_id", "left_anti"
    )
    return new_fetches.unionByName(not_stored.distinct())


def publish_fetch_queue(store: Store, fetches: DataFrame, load_id: str) -> DataFrame:
    """Write the crawl frontier to the fetcher's queue table under ``load_id`` and return it."""
    store.insert(FETCH_QUEUE, frontier(fetches), load_id)
    return store.added_by(FETCH_QUEUE, load_id).drop("load_id")
