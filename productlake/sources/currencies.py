"""Default currency lookup table, used when a job is not given one."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The shop's currency codes and their display symbols. HDK, NIS and TBH are shop-specific, not ISO 4217.
CURRENCY_TO_SYMBOL = {
    "AED": "د.إ",
    "ARS": "ARS$",
    "AUD": "AU$",
    "BGN": "лв.",
    "BRL": "R$",
    "CAD": "C$",
    "CHF": "CHF",
    "CLP": "CL$",
    "CNY": "¥",
    "COP": "Col$",
    "CZK": "Kč",
    "DKK": "DKr.",
    "EUR": "€",
    "GBP": "£",
    "HDK": "HK$",
    "HRK": "Kn",
    "HUF": "Ft",
    "IDR": "Rp",
    "INR": "Rs",
    "JPY": "円",
    "KRW": "₩",
    "MAD": "د.م.",
    "MXN": "MXN$",
    "MYR": "RM",
    "NGN": "₦",
    "NIS": "₪",
    "NOK": "NKr.",
    "NZD": "NZ$",
    "PEN": "S/.",
    "PHP": "PHP",
    "PLN": "zł",
    "RON": "lei",
    "RSD": "РСД",
    "RUB": "руб.",
    "SAR": "ر.س",
    "SEK": "SKr",
    "SGD": "S$",
    "TBH": "฿",
    "TRY": "TL",
    "TWD": "NT$",
    "UAH": "₴",
    "USD": "$",
    "ZAR": "R",
}


def default_currency_symbols(spark: SparkSession) -> DataFrame:
    """Return the shop's currencies as a DataFrame of (symbol, currency_type)."""
    columns = {
        "symbol": list(CURRENCY_TO_SYMBOL.values()),
        "currency_type": list(CURRENCY_TO_SYMBOL),
    }
    return spark.createDataFrame(pa.table(columns))
