"""Estimate the shop's implied exchange rates from products priced in multiple currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.periods import month_start
from productlake.operators.keyed import lookup_join
from productlake.operators.ordered import compute_lower_medians
from productlake.operators.prices import IS_VALID_PRICE, SERIES_KEY, filter_valid_prices
from productlake.sources.files import materialize

USD = "USD"
_RATE_KEY = ["currency_type", "rate_month"]


def estimate_monthly_rates(prices: DataFrame, base_currency: str = USD) -> DataFrame:
    """Return (currency_type, rate_month, rate): the monthly value of one unit of ``base_currency`` in each currency.

    For each product priced in both currencies, take the ratio of its monthly median prices. The rate is the median
    of those ratios. Medians make the estimate robust to misparsed prices and one-off offers.
    """
    valid_prices = filter_valid_prices(prices).select(
        *SERIES_KEY, month_start("scrape_timestamp").alias("rate_month"), "price"
    )
    median_prices = materialize(
        compute_lower_medians(valid_prices, [*SERIES_KEY, "rate_month"], "price")
    )
    base_prices = median_prices.filter(
        F.col("currency_type") == base_currency
    ).selectExpr("item_id", "rate_month", "price AS base_price")
    price_pairs = lookup_join(
        median_prices, base_prices, ["item_id", "rate_month"], "inner"
    )
    return compute_lower_medians(
        price_pairs.selectExpr(*_RATE_KEY, "price / base_price AS rate"),
        _RATE_KEY,
        "rate",
    )


def convert_prices(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_month``, ``rate`` and ``converted_price``, using the latest rate as of each price's month.

    All three are null if no such rate exists, or if the price has no timestamp or is not a finite positive amount.
    """
    prices_with_month = prices.withColumn(
        "month", F.when(F.expr(IS_VALID_PRICE), month_start("scrape_timestamp"))
    )
    currency_months = (
        prices_with_month.select("currency_type", "month").dropna().distinct()
    )
    known_rates = rates.selectExpr(
        "currency_type", "rate_month AS month", "struct(rate_month, rate) AS known"
    )
    # Forward-fill the rates. Each currency's window partition has only one row per month.
    effective_rates = currency_months.join(
        known_rates, ["currency_type", "month"], "full"
    ).selectExpr(
        "currency_type",
        "month",
        "max(known) OVER (PARTITION BY currency_type ORDER BY month) AS known",
    )
    return lookup_join(
        prices_with_month, effective_rates, ["currency_type", "month"]
    ).selectExpr(
        *prices.columns,
        "known.rate_month",
        "known.rate",
        "try_divide(price, known.rate) AS converted_price"
    )
