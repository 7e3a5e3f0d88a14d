"""Prioritise products for recrawling by the expected number of changes since their last visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join, union_all
from productlake.operators.ordered import OrderedGroups, previous_row, running_sum
from productlake.operators.prices import SERIES_KEY, filter_valid_prices
from productlake.sources.files import Scratch


def prioritise_revisits(
    products: DataFrame, prices: DataFrame, reviews: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each product's observed change counts, ``expected_missed`` and 1-based ``visit_order``.

    A product's observation period runs from the day it was first seen to the day of its last timestamped price. It is
    idle from then until the latest visit to any product; the current time is not used. ``expected_missed`` extrapolates
    its daily rate of price changes and reviews over the idle days. Ties are broken by earliest last visit, then item_id.
    """
    latest_price_times = prices.groupBy("item_id").agg(
        F.expr("max(scrape_timestamp) AS priced_at")
    )
    observation_periods = scratch.hold(
        products.join(latest_price_times, "item_id", "left").selectExpr(
            "item_id",
            "item_url",
            "greatest(first_seen_at, priced_at) AS last_visit_at",
            "CAST(first_seen_at AS date) AS first_day",
            "CAST(last_visit_at AS date) AS last_day",
        )
    )
    events = union_all(
        [_count_price_changes(prices), _count_new_reviews(reviews, observation_periods)]
    )
    event_counts = events.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in ("price_changes", "reviews_gained"))
    )
    idle_days = F.datediff(
        observation_periods.select(F.max("last_day")).scalar(), "last_day"
    )
    scored = (
        observation_periods.join(event_counts, "item_id", "left")
        .fillna(0)
        .withColumns(
            {
                "due": F.expr("price_changes + reviews_gained") * idle_days,
                "days": F.expr("datediff(last_day, first_day) + 1"),
            }
        )
    )
    # Floating-point rounding could cause false ties. Sorting by integer part, then fractional part, is exact.
    descending_sort_exprs = "-(due DIV days) AS whole", "-(due % days) / days AS rest"
    queue = scratch.hold(scored.selectExpr("*", "0 AS queue", *descending_sort_exprs))
    ordered_queue = OrderedGroups(
        queue, ["queue"], ["whole", "rest", "last_visit_at", "item_id"]
    )
    return ordered_queue.running(queue, before={"ahead": running_sum()}).selectExpr(
        "item_id",
        "item_url",
        "last_visit_at",
        "price_changes",
        "reviews_gained",
        "due / days AS expected_missed",
        "ahead + 1 AS visit_order",
    )


def _count_price_changes(prices: DataFrame) -> DataFrame:
    order_cols = ["scrape_timestamp", "price_id"]
    valid_prices = filter_valid_prices(prices).select(*SERIES_KEY, *order_cols, "price")
    series = OrderedGroups(valid_prices, SERIES_KEY, order_cols)
    with_previous = series.running(
        valid_prices, before={"previous": previous_row(*order_cols, "price")}
    )
    return with_previous.filter("price <> previous.price").selectExpr(
        "item_id", "1L AS price_changes"
    )


def _count_new_reviews(reviews: DataFrame, observation_periods: DataFrame) -> DataFrame:
    """Count reviews posted in the observation period. Duplicates count once, unless user_id is 0 (unknown)."""
    review_dates = reviews.selectExpr(
        "item_id", "user_id", "CAST(post_timestamp AS date) AS day"
    )
    date_ranges = observation_periods.select("item_id", "first_day", "last_day")
    new_reviews = lookup_join(review_dates, date_ranges, ["item_id"], "inner").filter(
        "day BETWEEN first_day AND last_day"
    )
    counts_by_key = new_reviews.groupBy("item_id", "user_id").count()
    return counts_by_key.selectExpr(
        "item_id", "IF(user_id = 0, count, 1) AS reviews_gained"
    )
