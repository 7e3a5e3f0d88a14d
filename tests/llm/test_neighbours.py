"""Compare k-means tree nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest

from productlake.llm import neighbours
from productlake.llm.kmeans_tree import KMeansTree
from productlake.llm.neighbours import IndexConfig, TreeIndex, find_nearest_neighbours
from productlake.llm.queries import search_embeddings
from productlake.llm.workspace import Workspace
from tests.llm.made_up import with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_rows


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        yield from (
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(sorted(candidates)[:k], 1)
        )


@pytest.fixture(scope="module")
def clustered():
    """Return vectors clustered around 30 centres, with every third vector a duplicate of the first."""
    rng = np.random.default_rng(0)
    centres = 10 * rng.normal(size=(30, 8))
    vectors = centres[rng.integers(30, size=1_500)] + rng.normal(size=(1_500, 8))
    vectors[::3] = vectors[0]
    return vectors


def test_traversal_starts_at_query_leaf_and_visits_every_leaf_once(clustered):
    tree = KMeansTree.fit(clustered, leaf_size=10, branching=4)
    visit_order = list(tree.best_bins(clustered[1]))
    leaves = tree.leaves_of(clustered)
    assert (
        visit_order[0] == leaves[1]
        and sorted(visit_order) == sorted(set(leaves))
        and len(visit_order) > 100
    )


def test_calibrated_search_meets_recall_with_few_leaves_and_exhaustive_search_is_exact(
    spark, clustered
):
    vectors = dict(enumerate(clustered.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    expected = list(brute_force_knn(vectors, range(0, 1_500, 5), 10))
    index = TreeIndex(
        vectors_df,
        IndexConfig(branching=4, leaf_rows=16, sample_values=8 * 900, cell_rows=128),
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    visits, recall = index.calibrate(queries_df, 10, recall=0.95, sample_queries=100)
    actual = {
        (row[0], row[2]) for row in collect_rows(index.search(queries_df, 10, visits))
    }
    assert recall >= 0.95 and visits <= 20
    assert sum((row[0], row[2]) in actual for row in expected) >= 0.9 * len(expected)
    assert_rows_equal(index.search(queries_df, 10, visits=10_000), expected)


@pytest.mark.parametrize("size", [400, 4_000])
def test_leaf_size_is_bounded_when_table_exceeds_sample(spark, size):
    rng = np.random.default_rng(1)
    vectors = 10 * rng.normal(size=(40, 8))[rng.integers(40, size=size)] + rng.normal(
        size=(size, 8)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = TreeIndex(
        vectors_df,
        IndexConfig(branching=4, leaf_rows=8, sample_values=8 * 100, cell_rows=128),
    )
    leaf_sizes = [
        count for _, count in collect_rows(index.tree.rows.groupBy("leaf").count())
    ]
    assert (
        sum(leaf_sizes) == size
        and max(leaf_sizes) <= 16
        and len(index.tree.top.centers) < 40
    )

    visits, _ = index.calibrate(
        vectors_df.filter("vec_id % 4 = 0"), 5, recall=0.95, sample_queries=100
    )
    actual = {
        (row[0], row[2])
        for row in collect_rows(
            index.search(vectors_df.filter("vec_id % 4 = 1"), 5, visits)
        )
    }
    expected = {
        n: np.argsort(np.square(vectors - vectors[n]).sum(axis=1))[1:6]
        for n in range(1, size, 4)
    }
    assert visits <= 30
    assert (
        np.mean(
            [
                (n, neighbour_id) in actual
                for n, neighbour_ids in expected.items()
                for neighbour_id in neighbour_ids
            ]
        )
        >= 0.9
    )


def test_only_first_copies_of_duplicate_vectors_are_candidates(spark, monkeypatch):
    original_in_lanes = neighbours.in_lanes
    candidate_counts = []
    monkeypatch.setattr(
        neighbours,
        "in_lanes",
        lambda *args: candidate_counts.append(args[1].count())
        or original_in_lanes(*args),
    )
    vectors = {n: [1.0, float(n % 100 == 99)] for n in range(1_000)}
    vectors_df = table(spark, list(vectors.items()))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 9 = 0"), k=3
    )
    assert_rows_equal(result_df, brute_force_knn(vectors, range(0, 1_000, 9), 3))
    assert candidate_counts == [8]


def test_queries_are_evaluated_once_and_their_vectors_are_not_written_per_cell(
    spark, monkeypatch
):
    original_hold = Workspace.hold
    written_columns = []
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        Workspace,
        "hold",
        lambda workspace, df: written_columns.append(set(df.columns))
        or original_hold(workspace, df),
    )

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    vectors = {n: [1.0, float(n)] for n in range(20)}
    query_rows = [
        (3, vectors[3]),
        (3, vectors[3]),
        (7, vectors[7]),
        (None, [1.0, 1.0]),
        (8, None),
        (9, []),
    ]
    queries_df = table(spark, query_rows).select("vec_id", "embedding")
    result_df = find_nearest_neighbours(
        table(spark, list(vectors.items())),
        queries_df.mapInArrow(count_rows, queries_df.schema),
        k=3,
    )
    assert_rows_equal(result_df, brute_force_knn(vectors, [3, 7], 3))
    assert row_counter.value == len(query_rows)
    assert not any({"cell", "vector"} <= columns for columns in written_columns)


def test_recall_on_sample_embeddings(spark, data_root):
    vectors = dict(
        collect_rows(
            spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select(
                "vec_id", "embedding"
            )
        )
    )
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(vectors, [n for n in vectors if n % 100 == 0], 10)
    }
    actual = collect_rows(search_embeddings(spark, f"{data_root}/sf0.1"))
    assert len(actual) == len(expected) and sum(
        (row[0], row[2]) in expected for row in actual
    ) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            (4, valid_vectors[4]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 5),
        ],
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df),
        brute_force_knn(valid_vectors, valid_vectors, 10),
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_2d = {n: [1.0, float(n)] for n in range(5)}
    vectors_3d = {n: [1.0, 2.0, float(n)] for n in range(5, 8)}
    vectors_df = table(spark, [*vectors_2d.items(), *vectors_3d.items()])
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df),
        [
            *brute_force_knn(vectors_2d, vectors_2d, 10),
            *brute_force_knn(vectors_3d, vectors_3d, 10),
        ],
    )
    with pytest.raises(ValueError, match="lengths"):
        TreeIndex(vectors_df)


def test_empty_index(spark):
    assert find_nearest_neighbours(
        table(spark, []), table(spark, [(1, [1.0])])
    ).isEmpty()
