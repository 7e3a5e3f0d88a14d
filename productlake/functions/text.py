"""Text cleaning and number parsing. Unparseable input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring), F.lit(""))
    return text


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(trimmed(text))


def head(text: ColumnOrName, max_chars: int | None) -> Column:
    """Return the first ``max_chars`` code points, or the full text if ``max_chars`` is ``None``."""
    return _to_column(text) if max_chars is None else F.substring(text, 1, max_chars)


def digits_of(text: ColumnOrName) -> Column:
    """Remove all non-digit characters, e.g. ``'1,204 reviews'`` becomes ``'1204'``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def whole_number(
    text: ColumnOrName, sql_type: str = "int", max_digits: int | None = None
) -> Column:
    """Parse the text as an integer if it contains only digits and fits ``sql_type``."""
    return _parse_number(text, f"[0-9]{{1,{max_digits or ''}}}", sql_type)


def decimal_number(text: ColumnOrName, sql_type: str = "float") -> Column:
    """Parse the text as a number if it consists of digits with an optional decimal point and fractional part."""
    return _parse_number(text, r"[0-9]+(?:\.[0-9]+)?", sql_type)


def _parse_number(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    """Cast text that matches ``pattern``.

    A plain cast would also accept signs, whitespace and exponents, and incurs an exception on each failure.
    """
    return F.when(
        F.regexp_like(text, F.lit(rf"\A{pattern}\z")), _to_column(text)
    ).try_cast(sql_type)


def _to_column(text: ColumnOrName) -> Column:
    return F.col(text) if isinstance(text, str) else text


def has_letter(text: ColumnOrName) -> Column:
    """Check whether the text contains a Unicode letter. Null returns false."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def distinct_words(*texts: ColumnOrName) -> Column:
    """Return the distinct lowercase words across all texts, ignoring nulls."""
    combined_text = F.lower(F.concat_ws(" ", *texts))
    return F.array_distinct(
        F.regexp_extract_all(combined_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
