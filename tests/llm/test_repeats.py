"""Test suffix sorting against sorted slices, and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from productlake.llm import repeats
from productlake.llm.queries import remove_repeated_passages
from productlake.llm.repeats import find_repeats, decode_kept_text
from productlake.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.made_up import documents, generate_words
from tests.support.compare import assert_rows_equal, collect_rows

REPEAT_PATTERNS = [b"a", b"ab", b"\0", b"\xff", b"abcab" * 9]


def reference_remove_repeats(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (substring := content[start : start + length]) in seen:
                removed_mask[start : start + length] = b"x" * length
            seen.add(substring)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"x+", removed_mask)
        ], kept_bytes


def passage(seed, num_words):
    return " ".join(generate_words(seed, num_words))


def test_difference_cover_spans_all_residues():
    assert {
        (first - second) % PERIOD
        for first in DIFFERENCE_COVER
        for second in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.sampled_from(REPEAT_PATTERNS), st.integers(1, 70)),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 7, 64, 65, 100, 129, 300, 5_000]),
    st.sampled_from([5, 200, 10**6]),
)
def test_concatenated_buckets_form_suffix_array(parts, depth, bucket_size):
    text = b"".join(pattern * count for pattern, count in parts)[:1_500]
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    starts, is_group_start = (
        np.concatenate(column).tolist() for column in zip(*buckets)
    )
    suffixes = [text[start : start + depth].ljust(depth, b"\0") for start in starts]
    assert sorted(starts) == list(range(len(text))) and suffixes == sorted(suffixes)
    assert is_group_start == [
        suffix != previous for suffix, previous in zip(suffixes, [None, *suffixes])
    ]


def test_buckets_stay_near_target_size():
    text = np.frombuffer((passage(1, 3_000) * 2).encode(), np.uint8)
    assert (
        max(
            len(starts)
            for starts, _ in SuffixSorter(text, 100).buckets(
                np.arange(len(text)), 1_000
            )
        )
        < 2_000
    )


@pytest.mark.parametrize("length", [1, 20, 100, 260])
def test_edge_case_texts_match_reference(spark, length):
    shared = passage(1, 80)
    base = "".join(random.Random(1).choices("abcdefgh", k=300))
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            shared,
            shared,
            f"{passage(2, 30)}{shared[:333]}{passage(3, 30)}{shared[200:]}",
        ),
        *(
            base,
            f"<{base[:99]}>",
            f"<{base[50:150]}>",
            base[:60],
            base[60:120],
            base[:100] + base[200:],
        ),
        *(
            "a" * 99,
            "a" * 100,
            "a" * 101,
            "xyz" * 200,
            "\0" * 350,
            "é" * 90,
            f"ã{'é' * 90}",
            "日本語😀" * 40,
        ),
        passage(4, 25_000) * 2,
    ]
    rows = list(zip(random.Random(2).sample(range(-50, 50), len(texts)), texts))
    assert_rows_equal(
        find_repeats(documents(spark, rows), length),
        reference_remove_repeats(rows, length),
    )


def test_skewed_anchors_are_spread_across_shards_without_missing_repeats(
    spark, monkeypatch
):
    max_shard_sizes = []
    original_by_shard = repeats._by_shard
    shard_bytes = 4_000

    def by_shard_spy(fragments):
        sizes_df = (
            fragments.selectExpr("shard", "length(content) AS size")
            .groupBy("shard")
            .sum("size")
        )
        max_shard_sizes.append(
            max((size for _, size in collect_rows(sizes_df)), default=0)
        )
        return original_by_shard(fragments)

    monkeypatch.setattr(repeats, "_by_shard", by_shard_spy)
    duplicates = [passage(1, 30)] * 300
    with_boilerplate = [
        " a line that very many of the documents share ".join([passage(n // 2, 9)] * 2)
        for n in range(300)
    ]
    rows = list(enumerate([*with_boilerplate, *duplicates, "=" * 30_000]))
    assert_rows_equal(
        find_repeats(documents(spark, rows), 100, shard_bytes),
        reference_remove_repeats(rows, 100),
    )
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) < 7 * shard_bytes


def test_handles_null_ids_duplicate_ids_duplicate_rows_and_empty_input(spark):
    first, second = passage(1, 40), passage(2, 40)
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (8, f"{second}!"),
        (8, f"{second}?"),
        (None, None),
    ]
    actual = collect_rows(
        find_repeats(documents(spark, rows)).select("doc_id", decode_kept_text())
    )
    assert [text for doc_id, text in actual if doc_id == 7] == [first, first]
    assert [text for doc_id, text in actual if doc_id is None] == ["", ""]
    assert sorted(len(text) for doc_id, text in actual if doc_id == 8) == [
        1,
        len(second) + 1,
    ]
    assert find_repeats(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, sample_shop):
    docs = pq.read_table(
        f"{sample_shop}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(
            zip(*docs.values()), 100
        )
    ]
    assert_rows_equal(remove_repeated_passages(spark, sample_shop), expected)
