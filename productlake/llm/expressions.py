"""Column expressions for word tokenization and shingling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column | str, width: int, short_texts: bool = True) -> Column:
    """Return a 64-bit hash of each ``width``-word shingle, in order. Words are runs of letters, marks and numbers.

    A text with fewer words yields one shingle, or none if ``short_texts`` is false. A text without words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + offset) for offset in range(width))
            ),
        )
        return F.when(F.size(words) >= (1 if short_texts else width), hashes).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), hash_shingles)
