"""Tests for token ids, bin completion (compared with brute force) and sequence packing round trips."""

import os
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from productlake.llm.bin_completion import best_fit_decreasing, lower_bound, pack_counts
from productlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from productlake.llm.tokens import Encoder
from tests.llm.made_up import documents, generate_words, with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_rows


def tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name="byte_bpe_50k.json"):
    return Encoder(tokenizer_path(name).read_text()), Tokenizer.from_file(
        str(tokenizer_path(name))
    )


def assert_same_token_ids(text, *name):
    encoder, tokenizer = encoders(*name)
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(st.text() | st.text(" \n\t\xa0'sdé1.<|>", max_size=40))
def test_token_ids_match_tokenizers_library(text):
    assert_same_token_ids(text)


def test_token_ids_match_for_added_tokens_long_whitespace_unicode_and_other_tokenizers():
    assert_same_token_ids("a <|endoftext|> b")
    assert_same_token_ids(" " * 1_100_000 + "x")
    assert_same_token_ids(
        " ".join(
            f"a{chr(code_point)}'s"
            for code_point in range(1, 0x20000, 3)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    assert_same_token_ids("Other Words, other ids", "word_bpe_49k.json")


def optimal_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    size, *rest = sizes
    placements = {
        tuple(sorted((*loads[:n], load + size, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, placement)
        for placement in placements
        if placement[-1] <= capacity
    )


@pytest.mark.parametrize("live_levels", [2, 64])
def test_bin_completion_finds_optimal_bin_count(monkeypatch, live_levels):
    monkeypatch.setattr("productlake.llm.bin_completion.LIVE_LEVELS", live_levels)
    rng, num_improved = random.Random(live_levels), 0
    for _ in range(500):
        capacity = rng.randint(10, 41)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = sorted(
            (rng.randint(low, high) for _ in range(rng.choice([0, 5, 8, 9, 9]))),
            reverse=True,
        )
        counts = [sizes.count(size) for size in range(capacity + 1)]
        bins = pack_counts(counts, steps=10**6)
        assert Counter(size for bin_items in bins for size in bin_items) == Counter(
            sizes
        )
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert (
            lower_bound(counts)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
            <= len(pack_counts(counts, steps=2))
        )
        num_improved += len(bins) < len(best_fit_decreasing(counts))
    assert num_improved >= 5


def test_sequences_unpack_to_original_documents(spark):
    rows = [(n, " ".join(generate_words(n, n % 40))) for n in range(200)]
    rows += [
        (200, None),
        (None, "no id"),
        (201, "a" + " a" * 62),
        (202, " ".join(generate_words(0, 5_000))),
        rows[7],
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows).coalesce(2), tokenizer_path(), capacity=64, end_id=2
    )
    packed_df = pack_chunks(chunks_df, capacity=64, shard_rows=300)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encoders()[1].encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected.update(
            (doc_id, n, start, tuple(ids[start:end]))
            for n, (start, end) in enumerate(pairwise(boundaries))
        )
    actual = collect_rows(packed_df.select("doc_id", "piece", "start", "ids"))
    assert (
        Counter(
            (*chunk_key, tuple(np.frombuffer(ids, "<u4"))) for *chunk_key, ids in actual
        )
        == expected
    )
    sequences = collect_rows(assemble_sequences(packed_df))
    unpacked = Counter()
    for _, token_bytes, doc_ids, offsets in sequences:
        assert offsets[0] == 0 and len(token_bytes) <= 4 * 64
        unpacked.update(
            zip(
                doc_ids,
                map(tuple, np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])),
            )
        )
    assert unpacked == Counter(
        (doc_id, ids) for doc_id, _, _, ids in expected.elements()
    )
    assert (
        len(sequences)
        <= 1.02 * sum(len(token_bytes) for _, token_bytes, _, _ in sequences) / 4 / 64
    )


def test_chunks_of_skewed_id_are_spread_across_shards(spark):
    rows = [
        *[(None, 0, 3)] * 1_000,
        *[(1, 0, 5)] * 1_000,
        *((n, 0, 4) for n in range(1_000)),
    ]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed_rows = collect_rows(pack_chunks(chunks_df, capacity=8, shard_rows=300))
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert len({row[3:] for row in packed_rows}) == len(rows)
    assert all(offset + length <= 8 for _, _, length, _, offset in packed_rows)
    assert (
        max(Counter(sequence_id >> 32 for *_, sequence_id, _ in packed_rows).values())
        < 400
    )


def test_packing_is_optimal_without_shard_or_step_limits(spark):
    lengths = [5, 4, 4, 3, 2, 2]
    chunks_df = spark.createDataFrame(
        enumerate(lengths), "doc_id long, length long"
    ).selectExpr("*", "0 AS piece")
    packed_df = pack_chunks(
        chunks_df, capacity=10, shard_rows=None, steps_per_piece=None
    )
    best_fit_bins = best_fit_decreasing([lengths.count(size) for size in range(11)])
    assert (
        packed_df.select("sequence_id").distinct().count()
        == optimal_bin_count(lengths, 10)
        < len(best_fit_bins)
    )


def test_invalid_lengths_get_null_offset_and_empty_input_returns_no_rows(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, None), (2, 0, 9), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    packed_df = pack_chunks(with_clashing_columns(chunks_df), capacity=8)
    assert_rows_equal(
        packed_df.select("doc_id", "offset", "size"),
        [(1, None, "extra"), (2, None, "extra"), (3, 0, "extra")],
    )
    assert pack_chunks(
        tokenize_and_chunk(documents(spark, []), tokenizer_path(), 8, 2), 8
    ).isEmpty()
