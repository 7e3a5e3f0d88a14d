"""Document fingerprints as FracMinHash (scaled) sketches, built entirely from column expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash", 2022). The threshold is the same for all texts, so an
excerpt's sketch is a subset of the full text's sketch regardless of their sizes, and sketches merge by union.
Only compare sketches built with the same settings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.expressions import WORD_PATTERN, let, shingle_hashes, text_or_empty
from productlake.operators.keyed import lookup_join

HASH_RANGE = 2**63
SHINGLE_CHARACTERS = 8


def scaled_sketch(text: Column | str, scale: int = 8, shingle_words: int = 5) -> Column:
    """Return a sorted, deduplicated sample of the text's shingle hashes, about one per ``scale`` words.

    Case and punctuation are ignored. Texts are never truncated, and the sketch depends only on the text, so
    duplicate rows get identical sketches.

    Only null and empty texts have an empty sketch. If no word shingle is sampled, because the text is short, repetitive
    or written without spaces, the sketch falls back to character shingles, and then to a single hash of the whole text.
    Fallback sketches distinguish such texts from each other, but have no overlap with word-based sketches.
    """
    if min(scale, shingle_words) < 1:
        raise ValueError("The scale and the shingle length must be positive.")
    lowercased = F.lower(text_or_empty(text))

    def sample_hashes(hashes: Column, fallback: Column) -> Column:
        below_threshold = F.filter(
            hashes,
            lambda value: F.shiftrightunsigned(value, 1) <= HASH_RANGE // scale - 1,
        )
        return let(
            below_threshold,
            lambda sample: F.when(
                F.size(sample) > 0, F.sort_array(F.array_distinct(sample))
            ).otherwise(fallback),
        )

    def build_char_sketch(normalized: Column) -> Column:
        shingles = F.regexp_extract_all(
            normalized, F.lit(f"(?s)(?=(.{{{SHINGLE_CHARACTERS}}}))."), 1
        )
        single_hash_sketch = F.when(normalized == "", F.array()).otherwise(
            F.array(F.xxhash64(normalized))
        )
        return sample_hashes(
            F.transform(shingles, lambda shingle: F.xxhash64(shingle)),
            single_hash_sketch,
        )

    joined_words = F.array_join(
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), " "
    )
    normalized = F.when(lowercased.rlike(WORD_PATTERN), joined_words).otherwise(
        lowercased
    )
    return sample_hashes(
        shingle_hashes(lowercased, shingle_words, short_texts=False),
        let(normalized, build_char_sketch),
    )


def encode_fingerprint(sketch: Column | str) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def decode_fingerprint(text: Column | str) -> Column:
    """Decode a hex string produced by ``encode_fingerprint`` back into a sketch."""
    hex_hashes = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, -10).cast("long"))


def merged(first: Column | str, second: Column | str) -> Column:
    """Return the union of two sketches, which is the sketch of both texts' shingles."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the fraction of ``part``'s shingles found in ``whole``. An empty ``part`` matches only an empty ``whole``."""
    fraction = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(fraction, (F.size(whole) == 0).cast("double"))


def resemblance(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Two empty sketches have a similarity of 1."""
    intersection_size = F.size(F.array_intersect(first, second))
    return let(
        intersection_size,
        lambda size: F.coalesce(
            F.try_divide(size, F.size(first) + F.size(second) - size), F.lit(1.0)
        ),
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge the ``sketch`` column globally or per group, with one row per ``hash`` so the result can be any size."""
    return sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()


def estimate_collection_containment(
    sketches: DataFrame, collection: DataFrame
) -> DataFrame:
    """Estimate the ``containment`` of each ``(doc_id, sketch)`` document in a merged collection.

    The result is null for an empty sketch. Rows with the same id, including null, are treated as one document.
    """
    hashes = sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    joined = lookup_join(
        hashes,
        collection.select("hash", F.lit(True).alias("found")).distinct(),
        ["hash"],
    )
    return joined.groupBy("doc_id").agg(
        F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    )
