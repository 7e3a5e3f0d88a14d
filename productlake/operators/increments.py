"""Incremental review loading with per-product high watermarks and early termination of pagination.

A product's watermark (the ``mark`` column) is the timestamp of its latest stored review. A review is fresh only if it
is strictly newer than the watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join
from productlake.operators.ordered import OrderedGroups, running_max, running_sum
from productlake.sources.files import materialize

DEFAULT_REVIEW_LIMIT = 10
IS_FRESH = "post_timestamp IS NOT NULL AND (mark IS NULL OR post_timestamp > mark)"
SITE_REVIEW_KEY = ["item_id", "user_id"]


class KeyCollisionError(ValueError):
    """Raised when two different reviews would be assigned the same key."""


def marks(reviews: DataFrame) -> DataFrame:
    """Return (item_id, mark) for each reviewed product. The watermark is null if none of its reviews has a timestamp."""
    return reviews.groupBy("item_id").agg(F.expr("max(post_timestamp) AS mark"))


def build_watermark_report(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each product's watermark, stored review count and number of reviews tied at the watermark."""
    counts_by_timestamp = reviews.groupBy("item_id", "post_timestamp").count()
    zero_counts = products.selectExpr(
        "item_id", "NULL AS post_timestamp", "0L AS count"
    )
    return (
        counts_by_timestamp.unionByName(zero_counts)
        .groupBy("item_id")
        .agg(
            F.expr("max(post_timestamp) AS mark"),
            F.expr("sum(count) AS stored_reviews"),
            F.expr("coalesce(max_by(count, post_timestamp), 0) AS at_mark"),
        )
    )


def filter_fresh_reviews(records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the records that have a timestamp and are newer than their product's watermark, if it has one."""
    return lookup_join(records, watermarks, ["item_id"]).filter(IS_FRESH).drop("mark")


def get_reachable_pages(
    pages: DataFrame, visits: OrderedGroups, continue_condition: str, limit: str | int
) -> DataFrame:
    """Return the pages reached by paginating from page 0 for as long as each page satisfies ``continue_condition``.

    ``pages`` must have one row per visit and page_no. ``limit``, a number or a column name, is an exclusive upper
    bound on page_no.
    """
    pages = pages.filter(f"page_no >= 0 AND page_no < {limit}")
    passed_count = running_sum(f"int(({continue_condition}) IS TRUE)")
    return (
        visits.running(pages, before={"_passed": passed_count})
        .filter("_passed = page_no")
        .drop("_passed")
    )


def before_stale_page(
    records: DataFrame, watermarks: DataFrame, review_limit: int = DEFAULT_REVIEW_LIMIT
) -> DataFrame:
    """Return each visit's fresh records, stopping at the first page that has none.

    Pages are sorted newest first, so a crawler would stop there. If a product has no watermark, even records without
    a timestamp count as fresh.
    """
    visit_key = ["scrape_id", "item_id"]
    records_with_watermark = lookup_join(
        records.filter("item_id IS NOT NULL"), watermarks, ["item_id"]
    )
    fresh_records = records_with_watermark.filter(
        "mark IS NULL OR post_timestamp > mark"
    )
    visits = OrderedGroups(records, visit_key, ["page_no"])
    reachable_pages = get_reachable_pages(
        fresh_records.select(*visit_key, "page_no").distinct(),
        visits,
        "true",
        review_limit,
    )
    return lookup_join(
        fresh_records, reachable_pages, [*visit_key, "page_no"], "left_semi"
    )


def with_running_watermark(
    records: DataFrame, watermarks: DataFrame, visit_col: str
) -> DataFrame:
    """Add ``mark``, the watermark that would apply to each record if all earlier visits to its product were stored.

    A visit is the set of records with the same item_id and ``visit_col``. Visits are ordered by their earliest
    ``scraped_at``, then by ``visit_col``.
    """
    visits = records.groupBy("item_id", visit_col).agg(
        F.expr("min(scraped_at) AS visited_at"), F.expr("max(post_timestamp) AS newest")
    )
    sort_keys = records.selectExpr("item_id", visit_col, "scraped_at AS visited_at")
    item_groups = OrderedGroups(sort_keys, ["item_id"], ["visited_at", visit_col])
    visits = item_groups.running(
        visits, before={"newest_before": running_max("newest")}
    )
    visit_watermarks = lookup_join(visits, watermarks, ["item_id"]).selectExpr(
        "item_id", visit_col, "greatest(mark, newest_before) AS mark"
    )
    return lookup_join(records, visit_watermarks, ["item_id", visit_col], "inner")


def replay_visits(records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Replay a backlog, returning each visit's starting watermark and its fresh, tied, stale and undated counts."""
    records = records.filter("item_id IS NOT NULL AND user_id IS NOT NULL")
    records = records.select(
        "record_id", "scrape_id", "item_id", "scraped_at", "post_timestamp"
    )
    return (
        with_running_watermark(records, watermarks, "scrape_id")
        .distinct()
        .groupBy("scrape_id", "item_id")
        .agg(
            F.expr("max(mark) AS mark_before"),
            F.expr(f"count_if({IS_FRESH}) AS fresh"),
            F.expr("count_if(post_timestamp = mark) AS tied"),
            F.expr("count_if(post_timestamp < mark) AS stale"),
            F.expr("count_if(post_timestamp IS NULL) AS undated"),
        )
    )


def find_missed_reviews(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the records at or before the watermark whose review was never stored, each with its ``mark``."""
    records_with_watermark = lookup_join(
        records.filter("user_id IS NOT NULL"), marks(reviews), ["item_id"], "inner"
    )
    return lookup_join(
        records_with_watermark.filter("post_timestamp <= mark"),
        reviews.select(*SITE_REVIEW_KEY).distinct(),
        SITE_REVIEW_KEY,
        "left_anti",
    )


def assign_stable_keys(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign each scraped review a 64-bit ``review_key``: its stored id if any, else a hash of its item and site ids.

    Raises ``KeyCollisionError`` if a hash collides with another hash or a stored id.
    """
    scraped_keys = records.select(*SITE_REVIEW_KEY).dropna().distinct()
    stored_ids = reviews.groupBy(*SITE_REVIEW_KEY).agg(
        F.expr("min(review_id) AS stored_review_id")
    )
    key_mapping = materialize(
        scraped_keys.join(stored_ids, SITE_REVIEW_KEY, "left").selectExpr(
            "*", "coalesce(stored_review_id, xxhash64(item_id, user_id)) AS review_key"
        )
    )
    all_keys = (
        key_mapping.filter("stored_review_id IS NULL")
        .select("review_key")
        .union(reviews.select("review_id"))
    )
    colliding_key = (
        all_keys.groupBy("review_key")
        .count()
        .filter("count > 1")
        .selectExpr("min(review_key)")
        .first()[0]
    )
    if colliding_key is not None:
        colliding_review = (
            key_mapping.filter("stored_review_id IS NULL")
            .filter(F.col("review_key") == colliding_key)
            .first()
        )
        raise KeyCollisionError(
            f"Key {colliding_key} of review {colliding_review.user_id} of {colliding_review.item_id} belongs to another review."
        )
    return key_mapping
