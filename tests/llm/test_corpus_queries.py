"""Test the mixing and packing queries and the full pipeline on the sample corpus against a Python reference."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from productlake.llm import queries
from productlake.llm.workspace import SHUFFLE_CLEANUP_SETTING, Workspace
from productlake.session import run_in_parallel
from tests.support.compare import assert_rows_equal, collect_rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


@pytest.fixture(scope="module")
def docs(sample_shop):
    return {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{sample_shop}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def pieces(docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, doc in docs.items():
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        stops = range(len(token_ids), 0, -1_024)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop].tobytes()),
                )
            )
    return expected


def test_mix_samples_whole_documents_and_meets_source_targets(spark, sample_shop, docs):
    rows = queries.mix_sources(spark, sample_shop).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        word_count = len(re.findall(r"[^\x20\x09-\x0D]+", docs[row.doc_id]["text"]))
        assert row.size == word_count and row.taken in (0, word_count, 2 * word_count)
        source_sizes[row.source] += word_count
        sampled_sizes[row.source] += row.taken
    weights, capped_sources = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(source_sizes))
    }, set()
    for _ in source_sizes:
        remaining_budget = 1.5 * source_sizes.total() - sum(
            2 * source_sizes[source] for source in capped_sources
        )
        rate = remaining_budget / sum(
            weights[source] for source in weights.keys() - capped_sources
        )
        capped_sources |= {
            source
            for source in source_sizes
            if rate * weights[source] > 2 * source_sizes[source]
        }
    targets = {
        source: min(rate * weights[source], 2 * source_sizes[source])
        for source in source_sizes
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def test_packed_pieces_match_tokenizer_output(spark, sample_shop, pieces):
    assert_rows_equal(
        queries.pack_documents(spark, sample_shop).select(*PIECE_COLUMNS), pieces
    )


def test_pipeline_deduplicates_and_packs_whole_documents(
    spark, sample_shop, docs, pieces
):
    piece_counts = Counter(
        collect_rows(corpus_pipeline.run(spark, sample_shop).select(*PIECE_COLUMNS))
    )
    packed_doc_ids = {piece[0] for piece in piece_counts}
    assert set(piece_counts) == {
        piece for piece in pieces if piece[0] in packed_doc_ids
    } and set(piece_counts.values()) == {1, 2}
    assert (
        len({docs[doc_id]["text"] for doc_id in packed_doc_ids})
        == len(packed_doc_ids)
        > len(docs) / 2
    )


def test_concurrent_steps_restore_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with Workspace(spark) as workspace:
        run_in_parallel(spark, *[lambda: workspace.hold(spark.range(3))] * 6)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
