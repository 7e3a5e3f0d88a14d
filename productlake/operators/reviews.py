"""Transformations on stored reviews. The table has no unique key, so it can contain duplicates of a site review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.periods import month_start
from productlake.functions.text import normalize_name, whole_number
from productlake.operators.keyed import first_per_key, last_per_key, lookup_join
from productlake.operators.ordered import OrderedGroups, running_sum
from productlake.sources.tables import REVIEWS

VALID_RATING_EXPR = "IF(review_rating BETWEEN 1 AND 5, review_rating, NULL)"
EDITABLE_COLUMNS = ("review_title", "review_text", "post_timestamp", "review_rating")
# Maps each editable column to its version column, which holds the timestamp and id of the value's source record.
VERSION_COLUMNS = {name: f"{name}_version" for name in EDITABLE_COLUMNS}
_SITE_REVIEW = ["item_id", "user_id"]
_RECORD_ORDER = ["scraped_at", "record_id"]

# Rows with the same item_id and user_id are duplicates. A user_id of 0 means unknown, so those rows stay distinct.
_UNKNOWN_USER_KEY_EXPR = "IF(user_id = 0, review_id, NULL) AS alone"
_DEDUP_KEY = ["item_id", "user_id", "alone"]


def first_tags(tags: DataFrame) -> DataFrame:
    """Return (review_id, tag_id, detected_language) for each review's first tag, which takes precedence."""
    return first_per_key(
        tags.select("review_id", "tag_id", "detected_language"),
        ["review_id"],
        ["tag_id"],
    )


def aggregate_ratings(reviews: DataFrame) -> DataFrame:
    """Return review count, rated count and total stars per product. Aggregating before a join avoids skew."""
    return reviews.groupBy("item_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr(f"count({VALID_RATING_EXPR}) AS rated"),
        F.expr(f"sum({VALID_RATING_EXPR}) AS stars"),
    )


def deduplicate_reviews(reviews: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each site review's first stored row, its number of copies and the first tag across those copies."""
    tagged_reviews = reviews.selectExpr(
        "review_id", "item_id", "user_id", _UNKNOWN_USER_KEY_EXPR
    ).join(first_tags(tags), "review_id", "left")
    return (
        tagged_reviews.groupBy(*_DEDUP_KEY)
        .agg(
            F.expr("min(review_id) AS review_id"),
            F.expr("count(*) AS copies"),
            F.expr("min(tag_id) AS tag_id"),
            F.expr("min_by(detected_language, tag_id) AS detected_language"),
        )
        .select(
            "review_id", "item_id", "user_id", "copies", "tag_id", "detected_language"
        )
    )


def _normalise_editable_values(records: DataFrame) -> DataFrame:
    """Conform the editable values of records with known ids to the table schema. Ratings outside 1 to 5 become null."""
    identified = records.filter("item_id IS NOT NULL AND user_id <> 0").select(
        *_SITE_REVIEW, *_RECORD_ORDER, *EDITABLE_COLUMNS
    )
    parsed = identified.withColumn(
        "review_rating", whole_number("review_rating", max_digits=1)
    )
    return REVIEWS.fit(parsed.withColumn("review_rating", F.expr(VALID_RATING_EXPR)))


def get_latest_values(records: DataFrame) -> DataFrame:
    """Return the editable values from the latest record of each site review."""
    return last_per_key(
        _normalise_editable_values(records), _SITE_REVIEW, _RECORD_ORDER
    )


def resolve_versioned_values(
    records: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return the latest non-null value of each editable column and the updated ``VERSION_COLUMNS`` per site review.

    ``stored_versions`` has one row of versions per site review. A value is set to null if its stored version is newer.
    """
    version_exprs = {
        name: F.when(F.isnotnull(name), F.struct(*_RECORD_ORDER))
        for name in EDITABLE_COLUMNS
    }
    latest = (
        _normalise_editable_values(records)
        .groupBy(*_SITE_REVIEW)
        .agg(
            *(
                F.max_by(name, version_expr).alias(name)
                for name, version_expr in version_exprs.items()
            ),
            *(
                F.max(version_expr).alias(VERSION_COLUMNS[name])
                for name, version_expr in version_exprs.items()
            ),
        )
    )
    previous_versions = stored_versions.select(
        *_SITE_REVIEW, F.struct(*VERSION_COLUMNS.values()).alias("seen")
    )
    return latest.join(previous_versions, _SITE_REVIEW, "left").selectExpr(
        *_SITE_REVIEW,
        *(
            f"IF({version} < seen.{version}, NULL, {name}) AS {name}"
            for name, version in VERSION_COLUMNS.items()
        ),
        *(
            f"greatest({version}, seen.{version}) AS {version}"
            for version in VERSION_COLUMNS.values()
        ),
    )


def edited_reviews(reviews: DataFrame, shown: DataFrame) -> DataFrame:
    """Apply the updates in ``shown`` to stored reviews and return only the changed rows, with a ``text_changed`` flag.

    A null in ``shown`` leaves the stored value unchanged.
    """
    matched = lookup_join(
        reviews,
        shown.select(*_SITE_REVIEW, F.struct(*EDITABLE_COLUMNS).alias("new")),
        _SITE_REVIEW,
        "inner",
    )
    merged_values = {name: F.coalesce(f"new.{name}", name) for name in EDITABLE_COLUMNS}
    change_flags = {
        name: ~value.eqNullSafe(F.col(name)) for name, value in merged_values.items()
    }
    changed = matched.filter(F.greatest(*change_flags.values()))
    return changed.withColumns(
        {**merged_values, "text_changed": change_flags["review_text"]}
    ).drop("new")


def paginate_newest_first(reviews: DataFrame, page_size: int = 5) -> DataFrame:
    """Assign each review a rank and page number within its product, newest first with null timestamps last."""
    reviews = reviews.select("review_id", "item_id", "post_timestamp")
    ordered_reviews = OrderedGroups(
        reviews, ["item_id"], ["post_timestamp", "review_id"]
    )
    return ordered_reviews.running(
        reviews, before={"older": running_sum()}, after={"newer": running_sum()}
    ).selectExpr(
        "review_id",
        "item_id",
        "newer + 1 AS recency_rank",
        f"newer DIV {page_size} AS page_no",
        f"(newer + older) DIV {page_size} > newer DIV {page_size} AS has_next",
    )


def compute_review_coverage(
    products: DataFrame, product_records: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the shop's latest reported review count, the stored count and the number missing for each product."""
    reported_counts = (
        product_records.withColumn(
            "shown", whole_number("customer_reviews_count", "bigint", max_digits=9)
        )
        .filter("shown IS NOT NULL")
        .groupBy("item_id")
        .agg(F.expr("max_by(shown, struct(scraped_at, scrape_id)) AS shown"))
    )
    stored_counts = (
        reviews.selectExpr("item_id", "user_id", _UNKNOWN_USER_KEY_EXPR)
        .distinct()
        .groupBy("item_id")
        .count()
    )
    return (
        products.join(reported_counts, "item_id", "left")
        .join(stored_counts, "item_id", "left")
        .selectExpr(
            "item_id",
            "coalesce(shown, customer_reviews_count) AS shown_reviews",
            "coalesce(count, 0) AS stored_reviews",
        )
        .selectExpr(
            "*",
            "shown_reviews - least(shown_reviews, stored_reviews) AS missing_reviews",
        )
    )


def compute_rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute the monthly and cumulative count and mean rating of each product's deduplicated, rated reviews.

    Each window partition holds only one row per month.
    """
    ratings = reviews.select(
        "item_id",
        "user_id",
        F.expr(_UNKNOWN_USER_KEY_EXPR),
        "review_id",
        F.expr(f"{VALID_RATING_EXPR} AS stars"),
        "post_timestamp",
    )
    monthly_totals = (
        ratings.groupBy(*_DEDUP_KEY)
        .agg(
            F.expr("min_by(stars, review_id) AS stars"),
            F.expr("min_by(post_timestamp, review_id) AS posted_at"),
        )
        .filter("stars IS NOT NULL AND posted_at IS NOT NULL")
        .groupBy("item_id", month_start("posted_at").alias("month_start"))
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("count_if(stars <= 2) AS low_reviews"),
            F.expr("sum(stars) AS stars"),
        )
    )
    cumulative_window = "OVER (PARTITION BY item_id ORDER BY month_start)"
    return monthly_totals.selectExpr(
        "* EXCEPT (stars)",
        "stars / review_count AS mean_rating",
        f"sum(review_count) {cumulative_window} AS running_count",
        f"sum(stars) {cumulative_window} / sum(review_count) {cumulative_window} AS running_mean",
    )


def estimate_active_users(reviews: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count reviews and estimate distinct user names per month, per year and overall.

    One HyperLogLog sketch is built per month, then merged for longer periods. 14 bits give a standard error of 0.8%.
    """
    monthly_sketches = (
        reviews.select(
            normalize_name("user_name").alias("name"),
            month_start("post_timestamp").alias("month"),
        )
        .filter("name <> '' AND month IS NOT NULL")
        .groupBy("month")
        .agg(
            F.expr("count(*) AS reviews"),
            F.hll_sketch_agg("name", sketch_bits).alias("names"),
        )
    )
    periods_expr = "array(format_string('%04d-%02d', year(month), month(month)), format_string('%04d', year(month)), 'all')"
    return (
        monthly_sketches.selectExpr(
            "reviews", "names", f"explode({periods_expr}) AS period"
        )
        .groupBy("period")
        .agg(
            F.expr("sum(reviews) AS review_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(names)) AS reviewers"),
        )
    )


def find_hot_products(reviews: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the products that account for at least ``1 / share_denominator`` of all reviews.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    return (
        reviews.groupBy("item_id")
        .agg(F.expr("count(*) AS estimated_reviews"))
        .withColumn("total_reviews", reviews.selectExpr("count(*)").scalar())
        .filter(f"estimated_reviews * {share_denominator} >= total_reviews")
    )
