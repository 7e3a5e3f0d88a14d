"""Test scaled MinHash sketches against exact shingle sets."""

import re

import pytest

from productlake.llm import fingerprints as fp
from tests.llm.made_up import documents, generate_words
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows


def compare_fingerprints(spark, pairs, *metrics, scale=8):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    sketches = pairs_df.select(
        *(fp.scaled_sketch(name, scale).alias(name) for name in "ab")
    )
    return collect_rows(
        sketches.select(
            *(metric("a", "b").alias(f"m{n}") for n, metric in enumerate(metrics))
        )
    )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs = documents(spark, [(1, " ".join(generate_words(0, 3_000) * 2))])
    sketches = docs.select(
        fp.scaled_sketch("text", 1).alias("every"),
        fp.scaled_sketch("text", 8).alias("kept"),
    )
    ((all_hashes, sampled_hashes, decoded_hashes),) = collect_rows(
        sketches.select("*", fp.decode_fingerprint(fp.encode_fingerprint("every")))
    )
    assert len(all_hashes) == 3_000 and decoded_hashes == all_hashes
    assert sampled_hashes == tuple(
        value for value in all_hashes if value % 2**64 < 2**64 // 8
    )
    assert not re.search("Python|Pandas|ArrowEval", get_physical_plan(sketches))


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    book = generate_words(0, 200_000)
    passage = book[70_000:71_000]
    half_new = book[:1_000] + generate_words(1, 1_000)
    pairs = [
        (" ".join(part), " ".join(book))
        for part in (passage, half_new, generate_words(2, 1_000))
    ]
    contained, half_contained, disjoint = compare_fingerprints(
        spark, pairs, fp.containment, fp.resemblance
    )
    assert contained == (1.0, pytest.approx(0.005, abs=0.002))
    assert half_contained[0] == pytest.approx(0.5, abs=0.1) and disjoint == (0.0, 0.0)


def test_similarity_of_null_empty_and_short_texts(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("Two words", "two, WORDS!"),
        ("a b c d e f", "b c d e f g h"),
    ]
    expected = [(1.0, 1.0), (0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (0.5, 0.25)]
    assert (
        compare_fingerprints(spark, pairs, fp.containment, fp.resemblance, scale=1)
        == expected
    )


def test_distinguishes_texts_with_no_sampled_word_shingles(spark):
    unspaced_text = "".join(generate_words(3, 400))
    unrelated_pairs = [
        ("the cat sat on the mat", "quarterly revenue fell sharply again")
    ]
    unrelated_pairs += [("!!", "??"), ("a", "b"), ("a", "")]
    pairs = [
        *unrelated_pairs,
        ("Two words", "two, WORDS!"),
        ("!!", "!!"),
        (unspaced_text, unspaced_text[: len(unspaced_text) // 2]),
    ]
    *exact_scores, (half_overlap_score,) = compare_fingerprints(
        spark, pairs, fp.resemblance
    )
    assert exact_scores == [(0.0,)] * 4 + [
        (1.0,)
    ] * 2 and half_overlap_score == pytest.approx(0.5, abs=0.15)


def test_similarity_is_exact_at_scale_one(spark):
    words = generate_words(4, 60)
    pairs = [
        (words[:end], words[start:])
        for start, end in ((0, 60), (10, 40), (30, 35), (50, 20))
    ]
    shingle_sets = [
        [{tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)} for tokens in pair]
        for pair in pairs
    ]
    actual = compare_fingerprints(
        spark,
        [tuple(map(" ".join, pair)) for pair in pairs],
        fp.containment,
        fp.resemblance,
        scale=1,
    )
    assert actual == [
        (len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets
    ]


def test_sketches_merge_by_union(spark):
    first, second, other = (" ".join(generate_words(seed, 400)) for seed in range(3))

    def make_sketches_df(rows):
        return documents(spark, rows).withColumn("sketch", fp.scaled_sketch("text"))

    collection = fp.merge_sketches(
        make_sketches_df([(1, first), (1, first), (2, second), (3, None)])
    )
    ((union,),) = compare_fingerprints(spark, [(first, second)], fp.merged)
    assert_rows_equal(collection, [(value,) for value in union])
    containment_df = fp.estimate_collection_containment(
        make_sketches_df([(None, second), (5, other), (6, "")]), collection
    )
    assert_rows_equal(containment_df, [(None, 1.0), (5, 0.0), (6, None)])
    assert fp.merge_sketches(make_sketches_df([])).isEmpty()
