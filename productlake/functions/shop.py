"""Parsers for the shop's id, price and review timestamp formats."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from productlake.functions.text import ColumnOrName, trimmed, remove_substrings

# Shop-specific formats: ids in URLs (pp_ for products, c_ for categories), amounts, the default currency
# symbol, and review timestamps such as "Nov 5,2023" or "NOV 05,2023 9:08:07".
ENTITY_ID_PATTERN = r"(?:^|[^A-Za-z0-9])((?:pp|c)_[^/.|]+)[/.|]"
AMOUNT_PATTERN = r"[0-9][0-9,]*(?:\.[0-9]+)?"
DEFAULT_SYMBOL = "$"
REVIEW_TIME_PATTERN = r"\A[A-Za-z]{3} ([0-9]{1,2}),((?!0000)[0-9]{4})((?: [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?)\z"
MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def entity_id(url: ColumnOrName) -> Column:
    """The product or category id in a URL: ``'/magnetic_lamp/pp_3.html'`` gives ``'pp_3'``."""
    return F.nullif(F.regexp_extract(url, ENTITY_ID_PATTERN, 1), F.lit(""))


def file_stem(url: ColumnOrName) -> Column:
    """Extract the text between a URL's last slash and last dot, which catalogs use to identify products."""
    return F.nullif(
        F.regexp_extract(F.substring_index(url, "/", -1), r"(?s)\A(.*)\.", 1), F.lit("")
    )


def extract_price_amount(text: ColumnOrName) -> Column:
    """Parse the first number in a price string, ignoring thousands separators."""
    return remove_substrings(
        F.regexp_substr(remove_substrings(text, "\n"), F.lit(AMOUNT_PATTERN)), ","
    ).try_cast("double")


def extract_currency_symbol(
    text: ColumnOrName, default: str | None = DEFAULT_SYMBOL
) -> Column:
    """Extract a price string's currency symbol. Return ``default`` if there is none, or null if there is no amount.

    Removing only the amount, rather than all digits and dots, preserves symbols such as ``DKr.``.
    """
    symbol = trimmed(
        F.regexp_replace(
            remove_substrings(text, "\n"), rf"\A([^0-9]*){AMOUNT_PATTERN}", "$1"
        )
    )
    return F.when(
        F.regexp_like(text, F.lit("[0-9]")),
        F.coalesce(F.nullif(symbol, F.lit("")), F.lit(default)),
    )


def review_time(text: ColumnOrName) -> Column:
    """Parse a review timestamp independently of the session time zone. Invalid input returns null."""
    text = trimmed(text)
    month = F.find_in_set(
        F.translate(F.substring(text, 1, 3), ascii_lowercase, ascii_uppercase),
        F.lit(MONTHS),
    )
    iso_text = F.regexp_replace(
        text,
        F.lit(REVIEW_TIME_PATTERN),
        F.concat(F.lit("$2-"), month.cast("string"), F.lit("-$1$3")),
    )
    return F.when(F.regexp_like(text, F.lit(REVIEW_TIME_PATTERN)), iso_text).try_cast(
        "timestamp_ntz"
    )
