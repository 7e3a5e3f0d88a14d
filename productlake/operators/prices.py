"""Queries over the append-only price history. A series is one product's prices in one currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.periods import month_start
from productlake.operators.keyed import last_per_key, lookup_join, union_all
from productlake.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_max,
    running_min,
    running_sum,
)

SERIES_KEY = ["item_id", "currency_type"]
IS_VALID_PRICE = "price > 0 AND price < double('inf')"


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the observations that have a timestamp and a finite, positive price."""
    return prices.filter(f"scrape_timestamp IS NOT NULL AND {IS_VALID_PRICE}")


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest observation of each series, breaking ties by the highest ``price_id`` (stored last)."""
    observations = filter_valid_prices(prices).select(
        *SERIES_KEY, "scrape_timestamp", "price_id", "price"
    )
    return last_per_key(observations, SERIES_KEY, ["scrape_timestamp", "price_id"])


def build_price_histories(prices: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect each series into a time-ordered list, with its latest, lowest and highest price.

    A list must fit in a single row. With ``page_size``, each series is split into numbered pages of at most that many
    observations, which supports series of any length; every page carries the summary prices of its whole series.
    """
    observations = filter_valid_prices(prices)
    series = OrderedGroups(observations, SERIES_KEY, ["scrape_timestamp", "price_id"])
    history_expr = """transform(
        sort_array(collect_list(struct(scrape_timestamp, price_id, price, discount_percentage))),
        seen -> struct(seen.scrape_timestamp, seen.price, seen.discount_percentage))"""
    if page_size:
        pages = (
            series.paged(observations, page_size)
            .groupBy(*SERIES_KEY, "page_no")
            .agg(F.expr(f"{history_expr} AS history"))
        )
        series_stats = observations.groupBy(*SERIES_KEY).agg(
            F.expr("max_by(price, struct(scrape_timestamp, price_id)) AS latest_price"),
            F.expr("min(price) AS lowest_price"),
            F.expr("max(price) AS highest_price"),
        )
        return lookup_join(pages, series_stats, SERIES_KEY, "inner")
    return series.lists(observations, history=history_expr).selectExpr(
        "*",
        "element_at(history, -1).price AS latest_price",
        "array_min(history.price) AS lowest_price",
        "array_max(history.price) AS highest_price",
    )


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Collapse each series into contiguous constant-price periods (SCD type 2), with the ratio to the previous price."""
    prices = filter_valid_prices(prices)
    series = OrderedGroups(prices, SERIES_KEY, ["scrape_timestamp"])
    deduplicated = prices.groupBy(*SERIES_KEY, "scrape_timestamp").agg(
        F.expr("max_by(price, price_id) AS price")
    )
    changes = series.running(
        deduplicated,
        before={"previous": previous_row("scrape_timestamp", "price")},
        after={"later": running_sum()},
    ).filter("NOT previous.price <=> price")
    periods = series.running(
        series.reusable(changes),
        after={"following": next_row("scrape_timestamp", "later")},
    )
    return periods.selectExpr(
        *SERIES_KEY,
        "scrape_timestamp AS valid_from",
        "following.scrape_timestamp AS valid_to",
        "price",
        "later - coalesce(following.later, -1) AS observations",
        "price / previous.price AS change_ratio",
    )


def join_price_as_of_review(
    reviews: DataFrame, prices: DataFrame, currency: str = "USD"
) -> DataFrame:
    """As-of join each review to the latest price observed for its product at the time it was posted.

    Reviews and prices are unioned into one timeline per product, which avoids joining each review to every price.
    """
    price_events = (
        filter_valid_prices(prices)
        .filter(F.col("currency_type") == currency)
        .selectExpr(
            "item_id",
            "scrape_timestamp AS moment",
            "false AS is_review",
            "price_id AS id",
            "struct(scrape_timestamp, price_id, price) AS observation",
        )
    )
    review_events = reviews.selectExpr(
        "item_id",
        "post_timestamp AS moment",
        "true AS is_review",
        "review_id AS id",
        "review_rating",
    )
    events = union_all([price_events, review_events])
    return (
        OrderedGroups(events, ["item_id"], ["moment", "is_review", "id"])
        .running(events, before={"known": running_max("observation")})
        .filter("is_review")
        .selectExpr(
            "id AS review_id",
            "item_id",
            "review_rating",
            "known.price_id",
            "known.price",
            "known.scrape_timestamp AS priced_at",
        )
    )


def validate_discounts(prices: DataFrame, days: int = 30) -> DataFrame:
    """Compare each advertised discount with the prices of its series over the preceding ``days``.

    Time is bucketed into blocks of that length, so a lookback window is a suffix of one block plus a prefix of
    the next. Both are running aggregates, read from marker rows at the window boundaries; a sliding frame would
    rescan all of its rows for every row.
    """
    prices = filter_valid_prices(prices)
    block_expr = f"floor(unix_date(CAST(moment AS date)) / {days}) AS block"
    event_times = f"""IF(discount_percentage > 0 AND discount_percentage < float('inf'),
        map('price', scrape_timestamp, 'to', scrape_timestamp, 'from', scrape_timestamp - INTERVAL {days} DAYS),
        map('price', scrape_timestamp))"""
    events = prices.selectExpr(
        *SERIES_KEY, "price_id", "price", f"explode({event_times}) AS (role, moment)"
    )
    events = events.selectExpr("*", block_expr, "role = 'price' AS is_price")
    price_expr = "IF(is_price, price, NULL)"
    aggregates = {
        "count": running_sum("int(is_price)"),
        "low": running_min(price_expr),
        "high": running_max(price_expr),
    }
    running_stats = OrderedGroups(
        events, [*SERIES_KEY, "block"], ["moment", "is_price", "price_id"]
    ).running(
        events,
        before={f"{name}_before": aggregate for name, aggregate in aggregates.items()},
        after={f"{name}_after": aggregate for name, aggregate in aggregates.items()},
    )
    verdict_expr = """CASE WHEN earlier_prices = 0 THEN 'unknown' WHEN price < earlier_low THEN 'new_low'
        WHEN price < earlier_high THEN 'lower' ELSE 'not_lower' END"""
    return (
        running_stats.filter("NOT is_price")
        .groupBy("price_id", "price")
        .agg(
            F.expr("sum(IF(role = 'to', count_before, count_after)) AS earlier_prices"),
            F.expr("min(IF(role = 'to', low_before, low_after)) AS earlier_low"),
            F.expr("max(IF(role = 'to', high_before, high_after)) AS earlier_high"),
        )
        .selectExpr(
            "price_id",
            "earlier_prices",
            "earlier_low",
            "earlier_high",
            f"{verdict_expr} AS verdict",
        )
    )


def find_price_outliers(prices: DataFrame, factor: int = 10) -> DataFrame:
    """Return prices more than ``factor`` times above or below the exact median of a series with at least three prices."""
    prices = prices.filter(IS_VALID_PRICE).select("price_id", *SERIES_KEY, "price")
    price_counts = prices.groupBy(*SERIES_KEY, "price").count()
    ranked = OrderedGroups(prices, SERIES_KEY, ["price"]).running(
        price_counts,
        before={"cheaper": running_sum("count"), "lowest": running_min("price")},
        after={"dearer": running_sum("count"), "highest": running_max("price")},
    )
    medians = (
        ranked.filter("cheaper + count + dearer >= 3")
        .filter(
            "(cheaper + count + dearer - 1) DIV 2 BETWEEN cheaper AND cheaper + count - 1"
        )
        .filter(f"highest > {factor} * price OR {factor} * lowest < price")
        .selectExpr(*SERIES_KEY, "price AS median_price")
    )
    return (
        lookup_join(prices, medians, SERIES_KEY, "inner")
        .filter(f"price > {factor} * median_price OR {factor} * price < median_price")
        .select("price_id", *SERIES_KEY, "price", "median_price")
    )


def compute_monthly_index(prices: DataFrame, main_categories: DataFrame) -> DataFrame:
    """Compute the geometric mean month-over-month price ratio per main category, over series priced in both months.

    ``main_categories`` maps item_id to main_category_id. Each series' window partition holds only one row per month.
    """
    closing_prices = (
        filter_valid_prices(prices)
        .groupBy(*SERIES_KEY, month_start("scrape_timestamp").alias("month_start"))
        .agg(F.expr("max_by(price, struct(scrape_timestamp, price_id)) AS price"))
    )
    matched_prices = closing_prices.selectExpr(
        "*",
        "lag(struct(month_start, price)) OVER (PARTITION BY item_id, currency_type ORDER BY month_start) AS previous",
    ).filter("previous.month_start = add_months(month_start, -1)")
    return (
        matched_prices.join(main_categories, "item_id")
        .groupBy("main_category_id", "month_start")
        .agg(
            F.expr("count(*) AS matched"),
            F.expr("exp(avg(ln(price) - ln(previous.price))) AS price_ratio"),
            F.expr("count_if(price > previous.price) AS risen"),
            F.expr("count_if(price < previous.price) AS fallen"),
        )
    )


def compute_price_quantiles(
    prices: DataFrame, main_categories: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate p10, p50 and p90 prices per main category and currency, with rank error 1/``accuracy``."""
    return (
        lookup_join(
            prices.filter(IS_VALID_PRICE), main_categories, ["item_id"], "inner"
        )
        .groupBy("main_category_id", "currency_type")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(f"percentile_approx(price, array(0.1, 0.5, 0.9), {accuracy}) AS q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )
