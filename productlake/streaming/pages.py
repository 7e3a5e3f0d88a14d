"""Streaming jobs that load fetched pages as they arrive and monitor crawl health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from productlake.functions.periods import hour_start
from productlake.jobs.load import Load, find_missing_products
from productlake.jobs.pages import (
    page_load,
    parse_product_pages,
    quarantine_invalid_pages,
)
from productlake.operators.extraction import extract_product_records, review_records
from productlake.operators.keyed import count_by, last_per_key, lookup_join, union_all
from productlake.operators.pages import IS_COMPLETE
from productlake.operators.records import deduplicate_products, build_product_rows
from productlake.session import cached, run_in_parallel
from productlake.sources.feeds import SCRAPED_REVIEW_COLUMNS, repartition_small_scan
from productlake.sources.files import Scratch
from productlake.sources.marks import PRODUCT_WATERMARKS
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCT_TABLES,
    PRODUCTS,
    QUARANTINED_PAGES,
    QUARANTINED_RECORDS,
    STORE_TABLES,
    Table,
)
from productlake.streaming.batches import (
    log_and_deduplicate,
    keep_all,
    retain_latest_versions,
    keep_marks,
    start_job,
    is_written_by_job,
)

PAGE_LOAD_JOB = "page_load"
HOURLY_KEY = ["hour_start", "page_kind"]

SEEN_PRODUCTS = Table(
    "streamed_products",
    dict(item_id="string"),
    key=("item_id",),
    bucket_by=("item_id",),
)

# Reviews that arrived before their product. They are also quarantined, but cannot be looked up there by item_id.
PENDING_REVIEWS = Table(
    "waiting_reviews",
    SCRAPED_REVIEW_COLUMNS,
    key=("item_id", "record_id"),
    bucket_by=("item_id",),
)

FETCH_LOG = Table(
    "fetch_log",
    dict(
        fetch_id="bigint",
        run_id="bigint",
        url="string",
        page_kind="string",
        page_no="int",
        hour_start="timestamp_ntz",
        chars="int",
    ),
    key=("hour_start", "fetch_id"),
    bucket_by=("hour_start",),
)

# Versioned table: the current counts for an hour are those with the highest batch_no.
CRAWL_HEALTH = Table(
    "crawl_health",
    dict(
        hour_start="timestamp_ntz",
        page_kind="string",
        fetches="bigint",
        empty_fetches="bigint",
        repeat_fetches="bigint",
        html_chars="bigint",
        batch_no="bigint",
    ),
    key=("batch_no", "hour_start", "page_kind"),
    bucket_by=("hour_start",),
)


def start_page_load(
    fetches: DataFrame,
    store: Store,
    currency_symbols: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Load products, prices and new reviews as their pages arrive. Incomplete pages are quarantined in full.

    Pages may arrive out of order. A product added by the stream is replaced if an earlier fetch of it arrives late,
    and reviews that arrive before their product are loaded in the batch that adds the product.
    """
    store.create(*STORE_TABLES)

    def write_batch(batch: DataFrame, load_id: str, _: int) -> None:
        load = page_load(store, load_id)
        with Scratch(store.spark) as scratch:
            pages = parse_product_pages(
                repartition_small_scan(batch, "fetch_id"), scratch
            )
            products = extract_product_records(pages.filter(IS_COMPLETE))
            reviews, *_ = run_in_parallel(
                store.spark,
                lambda: scratch.hold(review_records(pages.filter(IS_COMPLETE))),
                lambda: load.add_parents(products),
                lambda: store.insert(
                    SEEN_PRODUCTS, products.select("item_id").distinct(), load_id
                ),
                lambda: quarantine_invalid_pages(load, pages),
                store.marks.settle,
            )
            run_in_parallel(
                store.spark,
                lambda: _load_details_and_pending_reviews(
                    load, products, reviews, currency_symbols, scratch
                ),
                lambda: store.insert(
                    PENDING_REVIEWS,
                    _find_orphan_reviews(store, reviews, scratch).distinct(),
                    load_id,
                ),
                lambda: _backdate_first_seen(store, products),
            )

    retention_policies = dict.fromkeys(
        [*PRODUCT_TABLES, SEEN_PRODUCTS, QUARANTINED_PAGES, QUARANTINED_RECORDS],
        keep_all,
    )
    retention_policies |= {
        PRODUCT_WATERMARKS: keep_marks,
        PENDING_REVIEWS: lambda _, reviews: _filter_still_pending(store, reviews),
    }
    return start_job(
        fetches, store, PAGE_LOAD_JOB, write_batch, retention_policies, every
    )


def _find_orphan_reviews(
    store: Store, reviews: DataFrame, scratch: Scratch
) -> DataFrame:
    return lookup_join(
        reviews,
        find_missing_products(store, reviews, scratch),
        ["item_id"],
        "left_semi",
    )


def _filter_still_pending(store: Store, reviews: DataFrame) -> DataFrame:
    record_keys = reviews.selectExpr("string(record_id) AS record_key")
    quarantined = store.read(QUARANTINED_RECORDS, needed=record_keys).filter(
        "reason = 'unknown_item'"
    )
    return reviews.join(
        quarantined.selectExpr("try_cast(record_key AS bigint) AS record_id"),
        "record_id",
        "left_semi",
    )


def _load_details_and_pending_reviews(
    load: Load,
    products: DataFrame,
    reviews: DataFrame,
    currency_symbols: DataFrame,
    scratch: Scratch,
) -> None:
    store = load.store
    new_item_ids = store.added_by(
        PRODUCTS, load.load_id, needed=products.select("item_id")
    ).select("item_id")
    resolved_reviews = scratch.hold(
        lookup_join(
            store.read(PENDING_REVIEWS, needed=new_item_ids),
            new_item_ids,
            ["item_id"],
            "left_semi",
        )
    )
    load.add_details(
        products,
        union_all([reviews, resolved_reviews.drop("load_id")]),
        currency_symbols,
    )
    quarantine_key_exprs = (
        f"'{load.review_feed}' AS feed",
        "string(record_id) AS record_key",
        "'unknown_item' AS reason",
    )
    store.remove(
        QUARANTINED_RECORDS, resolved_reviews.selectExpr(*quarantine_key_exprs)
    )


def _backdate_first_seen(store: Store, products: DataFrame) -> None:
    streamed_products = store.written(
        PRODUCTS, needed=products.select("item_id")
    ).filter(is_written_by_job(PAGE_LOAD_JOB))
    stored_first_seen = streamed_products.selectExpr(
        "item_id", "load_id", "struct(first_seen_at, source_id) AS stored_at"
    )
    candidates = deduplicate_products(build_product_rows(products)).join(
        stored_first_seen, "item_id"
    )
    store.replace(
        PRODUCTS, candidates.filter("struct(first_seen_at, source_id) < stored_at")
    )


def build_page_load_report(store: Store) -> DataFrame:
    """Return the first-seen time, category count and number of prices added for each product seen by the stream."""
    is_streamed = is_written_by_job(PAGE_LOAD_JOB)
    counts = count_by(
        "item_id",
        sightings=store.read(SEEN_PRODUCTS),
        category_count=store.read(PRODUCT_CATEGORIES),
        prices_added=store.written(PRICES).filter(is_streamed),
    )
    seen_products = (
        store.read(PRODUCTS)
        .join(counts.filter("sightings > 0"), "item_id")
        .withColumn("is_new", is_streamed)
    )
    return seen_products.select(
        "item_id",
        "is_new",
        "first_seen_at",
        "granular_cat_id",
        "category_count",
        "prices_added",
    )


def start_crawl_health(
    fetches: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain fetch, failure and retry counts per hour and page kind, including arbitrarily late fetches.

    Each fetch is logged once, without its HTML, and each batch recomputes only the hours it added fetches to.
    """

    def write_batch(batch: DataFrame, load_id: str, batch_no: int) -> None:
        with cached(batch):
            changed_hours = (
                log_and_deduplicate(store, FETCH_LOG, batch, load_id)
                .select(*HOURLY_KEY)
                .distinct()
            )
            fetch_log = store.read(FETCH_LOG, needed=batch.select("hour_start"))
            counts = (
                lookup_join(fetch_log, changed_hours, HOURLY_KEY, "left_semi")
                .groupBy(*HOURLY_KEY)
                .agg(
                    F.expr("count(*) AS fetches"),
                    F.expr("count_if(chars = 0) AS empty_fetches"),
                    F.expr(
                        "count(*) - count(DISTINCT struct(run_id, url, page_no)) AS repeat_fetches"
                    ),
                    F.expr("sum(chars) AS html_chars"),
                )
            )
            store.insert(
                CRAWL_HEALTH,
                counts.selectExpr("*", f"{batch_no}L AS batch_no"),
                load_id,
            )

    log_entries = fetches.withColumn("hour_start", hour_start("fetched_at")).selectExpr(
        "* EXCEPT (html, fetched_at)", "coalesce(length(html), 0) AS chars"
    )
    retention_policies = {
        FETCH_LOG: keep_all,
        CRAWL_HEALTH: retain_latest_versions(HOURLY_KEY),
    }
    return start_job(
        log_entries, store, "crawl_health", write_batch, retention_policies, every
    )


def crawl_health(store: Store) -> DataFrame:
    """Return the latest counts for each hour and page kind."""
    return last_per_key(store.read(CRAWL_HEALTH), HOURLY_KEY, ["batch_no"]).drop(
        "batch_no", "load_id"
    )
