"""Test fill-in-the-middle against a reference implementation, and the learned index against the raw offsets."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from productlake.llm.fill_in_middle import (
    CHUNK_BYTES,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from productlake.llm.queries import rearrange_for_infilling
from productlake.llm.rank_index import RankIndex
from tests.llm.made_up import documents, generate_words
from tests.support.compare import assert_rows_equal, get_physical_plan

UNIT_PATTERNS = {
    "word": "[A-Za-z]+|[^A-Za-z]",
    "line": "[^\n]*\n|[^\n]+",
    "character": "(?s).",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    " ",
    "ab",
    "😀",
    "x<M>y",
    "<P",
    "S><",
    "naïve 日本語 😀@[`{\r\n\x00end",
    "a\n\nb\n",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, unit="word"):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    if draws[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 10**9), min_size=1, max_size=300),
    st.sampled_from([0, 1, 5, 127]),
)
def test_rank_and_select_are_exact_and_predictions_are_within_max_error(
    gaps, max_error
):
    offsets = np.cumsum(gaps)
    ranks = np.arange(len(gaps))
    index = RankIndex(np.array_split(offsets, 3), max_error)
    assert np.array_equal(index.select(ranks), offsets)
    assert np.abs(index.predict(ranks) - offsets).max() <= max_error
    positions = np.concatenate([[0], offsets - 1, offsets, offsets + 1, offsets * 2])
    assert np.array_equal(index.rank(positions), np.searchsorted(offsets, positions))


def test_index_of_word_boundaries_is_compact():
    index = RankIndex(
        [np.cumsum([len(word) + 1 for word in generate_words(1, 50_000)])]
    )
    assert len(index.firsts) < index.size / 500 and index.residuals.nbytes == index.size


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_and_long_texts_match_reference_and_round_trip(spark, unit):
    long_texts = [
        " ".join(generate_words(2, 40_000)),
        "w" * (3 * CHUNK_BYTES) + " tail",
        "é\n" * CHUNK_BYTES,
    ]
    edge_case_id_rows = [
        (None, "no id at all"),
        (-5, "below zero"),
        (3, "a b"),
        (3, "a b"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS * 12 + long_texts * 2), *edge_case_id_rows]
    examples = fill_in_middle(documents(spark, rows), 1, 90, 20, unit)
    assert "Exchange" not in get_physical_plan(examples)
    restored_df = examples.withColumn(
        "text", restore_original_text(F.col("output"), F.col("form"))
    )
    assert_rows_equal(
        restored_df,
        [(*reference_fill_in_middle(*row, unit), row[1] or "") for row in rows],
    )


def test_custom_sentinels_and_empty_input(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    examples = fill_in_middle(
        documents(spark, [(n, "if a <P> b: <|fim_") for n in range(30)]),
        7,
        100,
        sentinels=sentinels,
    )
    restored_df = examples.select(
        "form", restore_original_text(F.col("output"), F.col("form"), sentinels)
    ).distinct()
    assert_rows_equal(
        restored_df, [("psm", "if a <P> b: <|fim_"), ("spm", "if a <P> b: <|fim_")]
    )
    assert fill_in_middle(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="can overlap"):
        fill_in_middle(documents(spark, []), sentinels=Sentinels("#P#", "#S#", "#M#"))


def test_query_matches_reference_on_sample_corpus(spark, sample_shop):
    docs = pq.read_table(
        f"{sample_shop}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = [
        (*fields, sha256(output), sha256(doc["text"]))
        for doc in docs
        for *fields, output in [reference_fill_in_middle(**doc)]
    ]
    assert_rows_equal(rearrange_for_infilling(spark, sample_shop), expected)
