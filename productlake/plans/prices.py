"""Queries on the price history."""

from pyspark.sql import DataFrame, SparkSession

from productlake.jobs import reports
from productlake.operators import prices
from productlake.operators.catalog import main_categories
from productlake.sources.feeds import Dataset
from productlake.sources.store import Store


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and currency with its time-ordered price array and latest, min and max prices."""
    return prices.build_price_histories(Dataset(spark, data_dir).prices)


def price_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Return each full price history as numbered pages of bounded size, for series too long for one row."""
    return prices.build_price_histories(Dataset(spark, data_dir).prices, page_size)


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constant-price interval per product and currency, with the ratio to the previous price."""
    return prices.build_price_periods(Dataset(spark, data_dir).prices)


def price_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its product's latest USD price as of the time it was posted, or null if unknown."""
    data = Dataset(spark, data_dir)
    return prices.join_price_as_of_review(data.reviews, data.prices)


def verify_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each advertised discount as a new low, lower, or not lower compared with the previous 30 days."""
    return prices.validate_discounts(Dataset(spark, data_dir).prices)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices over 10x above or below the median for their product and currency, likely parsing errors."""
    return prices.find_price_outliers(Dataset(spark, data_dir).prices)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric mean of month-over-month product price changes per main category and month.

    Only products priced in both months are included, so changes in the product mix do not affect the index.
    """
    data = Dataset(spark, data_dir)
    return prices.compute_monthly_index(
        data.prices, main_categories(data.products, data.categories)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 10th, 50th and 90th percentiles of all observed prices per main category and currency."""
    data = Dataset(spark, data_dir)
    return prices.compute_price_quantiles(
        data.prices, main_categories(data.products, data.categories)
    )


def convert_prices_to_dollars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert every stored price to USD at the monthly exchange rate implied by the shop's own prices.

    A month without a rate uses the latest earlier one. The rates and the converted history are written as tables.
    A price with no timestamp, amount or rate yields nulls.
    """
    store = Store.working_copy(Dataset(spark, data_dir), out_dir)
    return reports.convert_prices_to_usd(store, "dollars").drop("scrape_timestamp")
