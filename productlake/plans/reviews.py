"""Queries for incremental review loading and for analysis of stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from productlake.jobs import corrections, upkeep
from productlake.jobs.load import Load
from productlake.operators import increments, reviews
from productlake.operators.predictions import estimate_ratings
from productlake.operators.records import validate_reviews
from productlake.sources.feeds import Dataset, repartition_small_scan
from productlake.sources.files import make_unique_path
from productlake.sources.store import Store


def review_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's watermark (latest stored review time), review count and count tied at the watermark."""
    data = Dataset(spark, data_dir)
    return increments.build_watermark_report(data.products, data.reviews)


def stop_at_stale_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new review records a crawler collects if each visit stops at the first page with no new reviews.

    Only the first ten pages of a visit are read, and all visits are compared against the stored watermarks.
    """
    data = Dataset(spark, data_dir)
    new_records = increments.before_stale_page(
        data.scraped_reviews, increments.marks(data.reviews)
    )
    return new_records.select("record_id", "scrape_id", "item_id", "page_no").distinct()


def backfill_review_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per backlog visit, the watermark after all earlier visits and how the visit's records compare to it."""
    data = Dataset(spark, data_dir)
    return increments.replay_visits(
        data.scraped_reviews, increments.marks(data.reviews)
    )


def recover_missed_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return the scraped reviews that are missing from the store but not newer than the watermark.

    Most review timestamps are date-only, so a review from the same day as the watermark is a ``tie``; one that the
    shop published late is ``older``.
    """
    data = Dataset(spark, data_dir)
    return upkeep.recover_reviews(
        Store.working_copy(data, out_dir), data.scraped_reviews, "recovery"
    )


def apply_review_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the stored reviews whose title, text, timestamp or rating changed in a later scrape.

    All duplicates of a review are updated and keep their ids. A text change deletes the tags to trigger re-detection.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    corrections.apply_edits(store, data.scraped_reviews, "edits")
    return corrections.build_edit_report(store, "edits")


def marks_after_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a review feed's edits, load its new reviews, and return each product's stored watermark at each stage.

    An edit can move a watermark backward or forward. Only the initial watermark is computed from all reviews.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    initial_watermarks = increments.marks(data.reviews).withColumnRenamed(
        "mark", "at_first"
    )
    store.marks.settle()
    store.once(
        "edits", lambda: corrections.apply_edits(store, data.scraped_reviews, "edits")
    )
    Load(store, "records").add_reviews(
        validate_reviews(data.scraped_reviews, data.products)
    )
    post_edit_watermarks = store.marks.read(apart_from="records").withColumnRenamed(
        "mark", "after_edits"
    )
    watermarks = (
        store.marks.read()
        .join(post_edit_watermarks, "item_id", "left")
        .join(initial_watermarks, "item_id", "left")
    )
    return watermarks.selectExpr(
        "item_id", "at_first", "after_edits", "mark AS after_load"
    )


def stable_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 64-bit key per scraped review: its stored id, or else a hash of product and site id.

    Raises ``KeyCollisionError`` if two reviews would get the same key.
    """
    data = Dataset(spark, data_dir)
    return increments.assign_stable_keys(data.scraped_reviews, data.reviews)


def dedupe_stored_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the review and language tables deduplicated to one row per site review, and return the retained rows.

    The first stored row is retained and inherits the first tag among its duplicates.
    """
    data = Dataset(spark, data_dir)
    return upkeep.compact_reviews(
        data.reviews,
        data.review_languages,
        Store(spark, out_dir or make_unique_path(spark, "store")),
    )


def paginate_reviews_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored review's rank and page number within its product, newest first, at five reviews per page."""
    return reviews.paginate_newest_first(Dataset(spark, data_dir).reviews)


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per product, the shop's reported review count, the distinct stored count, and the shortfall."""
    data = Dataset(spark, data_dir)
    return reviews.compute_review_coverage(
        data.products, data.scraped_products, data.reviews
    )


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly and cumulative count of rated reviews and mean rating."""
    return reviews.compute_rating_trend(Dataset(spark, data_dir).reviews)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and approximate distinct user name counts per month, per year and overall."""
    return reviews.estimate_active_users(Dataset(spark, data_dir).reviews)


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.1% of all reviews and so exceed a typical page limit."""
    return reviews.find_hot_products(Dataset(spark, data_dir).reviews)


def estimate_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings for unrated reviews from the words in their title and text.

    20% of the rated reviews are held out from training and also predicted, so that the error can be measured.
    """
    origin_expr = f"CASE WHEN {reviews.VALID_RATING_EXPR} IS NULL THEN 'unrated' WHEN review_id % 5 = 0 THEN 'withheld' END AS origin"
    reviews_with_origin = repartition_small_scan(
        Dataset(spark, data_dir).reviews, "review_id"
    ).selectExpr("*", origin_expr)
    return estimate_ratings(
        reviews_with_origin.filter("origin IS NULL"),
        reviews_with_origin.filter("origin IS NOT NULL"),
        "origin",
    )
