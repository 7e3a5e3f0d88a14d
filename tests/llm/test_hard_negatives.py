"""Test hard negative mining and its index against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from productlake.llm.hard_negatives import MiningConfig, mine_negatives
from productlake.llm.norm_bounded_index import NormBoundedIndex
from productlake.llm.queries import read_table, build_training_triples
from productlake.llm.score_windows import ScoreWindows
from productlake.llm.workspace import Workspace
from tests.llm.made_up import with_clashing_columns
from tests.support.compare import assert_rows_equal, get_physical_plan

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_vectors_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table))


def reference_hard_negatives(rows, anchor_stride, config=MiningConfig()):
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in rows
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: config.positives]:
            window = range(
                config.from_percent * positive_score,
                config.to_percent * positive_score + 1,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and 100 * row[0] in window
            ]
            for rank, (score, negative_id, _) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize("density", [0.1, 1])
@pytest.mark.parametrize("share", [-0.2, 0, 0.3, 0.8])
def test_index_threshold_search_matches_brute_force(density, share):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (400, 30)) * (rng.random((400, 30)) < density)
    queries = vectors[:40]
    allowed_mask = rng.random((400, 40)) < 0.9
    norms = np.linalg.norm(queries, axis=1)
    thresholds = np.ceil(share * norms * norms.mean()).astype(int)
    row_indices, query_indices, scores = NormBoundedIndex(
        vectors, share * norms.mean()
    ).search(queries, thresholds, allowed_mask)
    dot_products = vectors @ queries.T
    assert np.array_equal(
        [row_indices, query_indices],
        np.nonzero(allowed_mask & (dot_products >= thresholds)),
    )
    assert np.array_equal(scores, dot_products[row_indices, query_indices])


@pytest.mark.parametrize("wanted", [0, 1, 3, 50])
def test_score_windows_keep_top_k_and_raise_thresholds(wanted):
    rng = np.random.default_rng(wanted)
    window_counts = np.array([1, 3, 2])
    scores = rng.integers(-10, 20, (3, 200))
    lower_bounds = rng.integers(-10, 15, 6)
    windows = ScoreWindows(window_counts, lower_bounds, lower_bounds + 4, wanted)
    num_candidates = 0
    for ids in np.split(np.arange(200), 20):
        anchors, positions = np.nonzero(
            scores[:, ids] >= windows.thresholds(np.arange(3))[:, None]
        )
        windows.offer(anchors, ids[positions], scores[anchors, ids[positions]])
        num_candidates += len(anchors)
    expected = []
    for window, (anchor_scores, lower_bound) in enumerate(
        zip(np.repeat(scores, window_counts, axis=0), lower_bounds)
    ):
        in_window = sorted(
            (-score, row)
            for row, score in enumerate(anchor_scores)
            if lower_bound <= score <= lower_bound + 4
        )
        expected += [(window, row, -score) for score, row in in_window[:wanted]]
    assert list(zip(*windows.best())) == expected
    num_unpruned = np.sum(
        scores >= np.minimum.reduceat(lower_bounds, [0, 1, 4])[:, None]
    )
    assert (
        num_candidates == num_unpruned
        if wanted == 50
        else num_candidates < num_unpruned
    )


def test_multi_index_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    num_rows = 800 * spark.sparkContext.defaultParallelism
    embeddings = np.where(
        rng.random((num_rows, 1)) < 1 / 3, [1.5, 1, -1], rng.normal(size=(num_rows, 3))
    )
    labels = np.where(
        rng.random(num_rows) < 0.8, 0, rng.integers(num_rows // 20, size=num_rows)
    )
    rows = list(zip(range(num_rows), embeddings.tolist(), labels.tolist()))
    anchor_stride = num_rows // 140
    config = MiningConfig(scale=4)
    triples = mine_negatives(
        make_vectors_df(spark, rows), F.col("vec_id") % anchor_stride == 0, config
    )
    assert_rows_equal(triples, reference_hard_negatives(rows, anchor_stride, config))


def test_high_threshold_prunes_dimensions_and_candidates():
    vectors = np.random.default_rng(2).normal(size=(1_000, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    index = NormBoundedIndex(vectors, 0.7 * 256)
    assert (
        sum(np.count_nonzero(postings.values) for postings in index.postings)
        < 0.55 * vectors.size
    )
    assert (
        index.candidates(
            vectors[:50], np.full(50, 0.71 * 256**2), np.ones((1_000, 50), bool)
        ).mean()
        < 0.02
    )


@pytest.mark.parametrize(
    "mining, block_components",
    [(MiningConfig(), 2**21), (MiningConfig(2, 4, 0, 100, scale=2), 200)],
)
def test_handles_ties_duplicates_zero_vectors_and_mixed_dimensions(
    spark, mining, block_components
):
    rng = np.random.default_rng(3)
    embeddings = [
        *rng.normal(size=(120, 6)).tolist(),
        *[[1.0, -0.5, 0.25, 0, 0, 1]] * 60,
    ]
    embeddings += [
        [0.0] * 6,
        [],
        [3.0],
        [1e6, 0.001],
        [1e6, 0.002],
        [8e5, 1],
        [-40.0] * 7,
    ] * 3
    ids = rng.permutation(len(embeddings)) - 20
    labels = rng.integers(4, size=len(embeddings))
    rows = list(zip(ids.tolist(), embeddings, labels.tolist()))
    rows += [
        (500, [1.0, 1.0], 8),
        (505, [1.0, 0.0], 9),
        (506, [-1.0, 0.0], 9),
        (507, [0.0, 1.0], 9),
    ]
    triples = mine_negatives(
        make_vectors_df(spark, rows), F.col("vec_id") % 5 == 0, mining, block_components
    )
    assert_rows_equal(triples, reference_hard_negatives(rows, 5, mining))


def test_lower_thresholds_use_fewer_batches_with_one_task_per_block(spark, monkeypatch):
    original_hold_in_turns = Workspace.hold_in_turns
    batches_per_call = []

    def spy_hold_in_turns(workspace, batches):
        batches_per_call.append(list(batches))
        return original_hold_in_turns(workspace, batches_per_call[-1])

    monkeypatch.setattr(Workspace, "hold_in_turns", spy_hold_in_turns)
    rows = [(n, [math.cos(n / 9), math.sin(n / 9), 0], n % 3) for n in range(112)]
    rows += [(200, [0, 0, 1], 7), (201, [0.8, 0, 0.6], 7), (203, [0.8, 0, 0.35], 8)]
    triples = mine_negatives(
        make_vectors_df(spark, rows), F.col("vec_id") % 2 == 0, block_components=60
    )
    assert_rows_equal(triples, reference_hard_negatives(rows, 2))
    assert list(map(len, batches_per_call)) == [3, 1, 1, 3, 1, 1]
    assert "hashpartitioning(block" not in get_physical_plan(batches_per_call[0][0])


@pytest.mark.parametrize("highest", [2**15 - 1, 2**15, 2**31 - 1])
def test_components_at_integer_type_limits(spark, highest):
    rows = [
        (0, [highest], 1),
        (1, [highest], 1),
        (2, [highest * 0.75], 2),
        (3, [-highest], 2),
    ]
    triples = mine_negatives(
        make_vectors_df(spark, rows), F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert_rows_equal(triples, [(0, 1, 1, 2, highest**2, highest * (3 * highest // 4))])


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [0.75, 0.0], 2),
        (3, [0.5, 0.0], 2),
        (4, [0.99, 0.0], 2),
    ]
    invalid_rows = [
        (None, [0.9, 0], 2),
        (5, [0.9, 0], None),
        (6, None, 2),
        (7, [0.9, None], 2),
        (8, [0.9, math.nan], 2),
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *invalid_rows,
        (9, [0.9, -math.inf], 2),
        (2, [0.8, 0.0], 3),
    ]
    triples = mine_negatives(make_vectors_df(spark, rows), F.col("vec_id") == 0)
    assert_rows_equal(
        triples, [(0, 1, 1, 2, 65_536, 49_152), (0, 1, 2, 3, 65_536, 32_768)]
    )


def test_handles_empty_input_and_rejects_int64_score_overflow(spark):
    assert mine_negatives(make_vectors_df(spark, []), F.lit(True)).isEmpty()
    with pytest.raises(ValueError, match="64 bits"):
        mine_negatives(make_vectors_df(spark, [(0, [1e30], 1)]), F.lit(True))


def test_query_matches_reference_on_sample_embeddings(spark, sample_shop):
    rows = zip(
        *pq.read_table(f"{sample_shop}/embeddings.parquet", columns=VECTOR_SCHEMA.names)
        .to_pydict()
        .values()
    )
    expected = list(reference_hard_negatives(rows, 50))
    assert expected
    assert_rows_equal(
        build_training_triples(read_table(spark, sample_shop, "embeddings")), expected
    )
