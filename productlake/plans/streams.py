"""Queries that replay a stored feed through a streaming job and return its output tables.

The job is stopped and restarted from its checkpoint after every replayed batch.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from productlake.jobs.corrections import REVIEW_EDITS
from productlake.jobs.enrich import saved_detector
from productlake.operators.languages import with_ids
from productlake.operators.reviews import EDITABLE_COLUMNS
from productlake.session import run_in_parallel
from productlake.sources.feeds import Dataset
from productlake.sources.files import Scratch, materialize
from productlake.sources.replay import FeedReplay, run_replays, epoch_seconds_sql
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS
from productlake.streaming import pages, prices, reviews
from productlake.streaming.batches import TIDY_EVERY, is_written_by_job


@contextmanager
def _open_stream_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Iterator[tuple[Dataset, Store, str]]:
    """Yield the dataset, a working copy of its store, and a replay directory.

    The directory is temporary unless ``out_dir`` is set, since only then can the replay be resumed.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    with Scratch(spark) as scratch:
        yield data, store, store.path("replays") if out_dir else scratch.new_path()


def stream_page_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pages in micro-batches as they arrive, and return the final state of each product seen."""
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replay = FeedReplay(data.shop_pages, "fetch_id", f"{replay_dir}/page_load")
        run_replays(
            lambda fetches: pages.start_page_load(
                fetches, store, data.currency_symbols
            ),
            replay,
        )
    return pages.build_page_load_report(store)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain and return hourly totals of fetches, empty fetches, retries and HTML size per page kind."""
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replay = FeedReplay(data.shop_pages, "fetch_id", f"{replay_dir}/crawl_health")
        run_replays(lambda fetches: pages.start_crawl_health(fetches, store), replay)
    return pages.crawl_health(store)


def stream_new_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return the reviews from a stream of scrapes that are newer than their product's high-water mark."""
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replay = FeedReplay(
            data.scraped_reviews,
            epoch_seconds_sql("scraped_at"),
            f"{replay_dir}/new_reviews",
        )
        run_replays(lambda records: reviews.start_new_reviews(records, store), replay)
    new_reviews = store.written(REVIEWS).filter(
        is_written_by_job(reviews.NEW_REVIEWS_JOB)
    )
    return new_reviews.selectExpr(
        "item_id", "user_id", "source_id AS record_id", "scraped_at", "post_timestamp"
    )


def stream_review_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored reviews from a stream of scrapes, and return those whose final values differ from the export.

    Each column takes the latest value seen in any record. The replay has enough batches to trigger file compaction.
    """
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replay = FeedReplay(
            data.scraped_reviews,
            "record_id",
            f"{replay_dir}/review_edits",
            deliveries=TIDY_EVERY,
        )
        run_replays(lambda records: reviews.start_review_edits(records, store), replay)
    edited_ids = materialize(store.read(REVIEW_EDITS).select("review_id").distinct())
    old_reviews, new_reviews = (
        with_ids(df, edited_ids).selectExpr(
            "review_id", f"struct({', '.join(EDITABLE_COLUMNS)}) AS {alias}"
        )
        for alias, df in (
            ("old", data.reviews),
            ("new", store.sifted(REVIEWS, edited_ids)),
        )
    )
    changed_reviews = old_reviews.join(new_reviews, "review_id").filter("old <> new")
    return changed_reviews.selectExpr(
        "review_id", "new.*", "NOT old.review_text <=> new.review_text AS text_changed"
    )


def stream_attach_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join a stream of reviews to a stream of visits, and return each matched review with its visit's product.

    Unmatched reviews, whose visit never arrived, are written to a separate table.
    """
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replays = run_in_parallel(
            spark,
            lambda: FeedReplay(
                data.scraped_reviews, "record_id", f"{replay_dir}/attach_reviews"
            ),
            lambda: FeedReplay(
                data.scraped_products, "scrape_id", f"{replay_dir}/attach_visits"
            ),
        )
        run_replays(
            lambda review_records, product_records: reviews.start_review_attachment(
                review_records, product_records, store
            ),
            *replays,
        )
    reviews.report_unattached_reviews(store, "replay")
    return store.read(reviews.ATTACHED_REVIEWS).select(
        "record_id", "scrape_id", "user_id", "item_id", "item_name"
    )


def stream_language_tagging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a detector, use it to tag each untagged review in a stream, and return the added tags."""
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        detector, replay = run_in_parallel(
            spark,
            lambda: saved_detector(store),
            lambda: FeedReplay(
                data.reviews, "review_id", f"{replay_dir}/language_tagging"
            ),
        )
        run_replays(
            lambda review_stream: reviews.start_language_tagging(
                review_stream, store, detector
            ),
            replay,
        )
    tags = store.written(REVIEW_LANGUAGES).filter(
        is_written_by_job(reviews.LANGUAGE_TAGGING_JOB)
    )
    return tags.select("review_id", "detected_language", "certainty_percentage")


def stream_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain and return each product's latest and lowest price per currency from a stream of records."""
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replay = FeedReplay(
            data.scraped_products, "scrape_id", f"{replay_dir}/current_prices"
        )
        run_replays(
            lambda records: prices.start_current_prices(
                records, store, data.currency_symbols
            ),
            replay,
        )
    return prices.current_prices(store)


def stream_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record and return a change event for each scraped price that differs from the prior stored or streamed one."""
    with _open_stream_workspace(spark, data_dir, out_dir) as (data, store, replay_dir):
        replay = FeedReplay(
            data.scraped_products,
            epoch_seconds_sql("scraped_at"),
            f"{replay_dir}/price_changes",
        )
        run_replays(
            lambda records: prices.start_price_changes(
                records, store, data.currency_symbols
            ),
            replay,
        )
    return store.read(prices.PRICE_CHANGES).drop("load_id")
