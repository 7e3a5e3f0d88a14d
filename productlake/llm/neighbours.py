"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with calibrated recall.

The tree determines which leaves each query probes (see ``grown_tree``). The vectors stay in a table and are cogrouped
with the queries by cell, a group of a few neighbouring leaves.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from productlake.llm.arrays import flatten_list_array
from productlake.llm.grown_tree import (
    DistributedKMeansTree,
    IndexConfig,
    sample_by_hash,
    in_lanes,
    to_vector_matrix,
)
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import union_all

PROBE_GROWTH_FACTOR = 1.15
# Each calibration step through the subtrees runs a Spark job, so grow faster to take fewer steps.
DEEP_PROBE_GROWTH_FACTOR = 1.5
MAX_VALUES_PER_BATCH = 2**22
FLOAT_TOLERANCE = 1e-12
RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
RESULT_SCHEMA = "query_id long, vec_id long, score double"


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall this achieved on the sampled queries."""

    visits: int
    recall: float


class TreeIndex:
    """An index over ``(vec_id, embedding)`` rows, stored in the shared directory until the application ends.

    Indexed rows and queries are skipped if their id is null, or if their vector is null, all zeros, or has a null or
    non-finite component. Rows that share an id and a dimension are deduplicated to the vector that sorts first. Other
    columns are ignored. Searching an empty index returns no rows.

    Only vectors of the same dimension are comparable. If there are several dimensions, ``width`` must select one.
    """

    def __init__(
        self,
        vectors: DataFrame,
        config: IndexConfig = IndexConfig(),
        width: int | None = None,
    ):
        counts = _count_rows_by_dimension(vectors)
        if width is None and len(counts) > 1:
            raise ValueError(
                f"The vectors have the lengths {sorted(counts)}; choose one as the width."
            )
        self._shape = config
        self.width = width or next(iter(counts), 1)
        self.tree = DistributedKMeansTree(
            _deduplicate_vectors(vectors, self.width),
            counts.get(self.width, 0),
            self.width,
            config,
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until a hash-based sample of the queries reaches the target ``recall``.

        The ground truth is computed by brute force against every row. The top-level tree is calibrated first, since
        deeper levels cannot recover neighbours that it misses.
        """
        queries = _deduplicate_vectors(queries, self.width)
        sample = sample_by_hash(queries, queries.count(), sample_queries)
        recall = min(recall, 1)
        ground_truth = self._true_neighbours(sample, k)
        top_calibration = self._widen_in_top(sample, ground_truth, recall)
        if not (self.tree.levels and len(ground_truth)):
            return top_calibration
        with Workspace(spark := queries.sparkSession) as workspace:
            sample_df, visits = workspace.hold(spark.createDataFrame(sample)), max(
                top_calibration.visits, k + 1
            )
            while True:
                visited = self.tree.best_leaves(sample_df, visits, workspace).toDF(
                    "query_id", "leaf"
                )
                achieved_recall = visited.join(
                    spark.createDataFrame(ground_truth), visited.columns
                ).count() / len(ground_truth)
                if achieved_recall >= recall:
                    return Calibration(visits, achieved_recall)
                visits = ceil(visits * DEEP_PROBE_GROWTH_FACTOR)

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows in each query's best ``visits`` leaves.

        At least ``k + 1`` leaves are probed to ensure enough candidates. A query never matches its own id. Scores
        are exact distances in double precision, and ties are broken by the lower id.
        """
        config = self._shape
        workspace = Workspace(queries.sparkSession)
        queries = workspace.hold(_deduplicate_vectors(queries, self.width))
        cell = F.expr(f"leaf DIV {ceil(config.cell_rows / config.leaf_rows)} AS cell")
        visited = self.tree.best_leaves(queries, max(visits, k + 1), workspace).groupBy(
            "vec_id", cell
        )
        probes = workspace.hold(
            visited.agg(F.collect_list("leaf").alias("leaves"))
        ).join(queries, "vec_id")
        # Duplicate vectors with higher ids lose every tie, so keep only k + 1 copies of each to avoid skewed cells.
        duplicate_rank = F.expr(
            "row_number() OVER (PARTITION BY xxhash64(vector), vector ORDER BY vec_id) AS copy"
        )
        candidates = self.tree.rows.select(
            "vec_id", "vector", "leaf", cell, duplicate_rank
        ).filter(F.col("copy") <= k + 1)
        cogrouped = in_lanes(probes, candidates, "cell", config.cell_rows, workspace)
        local_top_k = cogrouped.applyInArrow(
            lambda query_batch, rows: _find_top_k(query_batch, rows, k), RESULT_SCHEMA
        )
        return _top_k(local_top_k, k).select("query_id", "rank", "vec_id", "score")

    def _true_neighbours(self, sample: pa.Table, k: int) -> pa.Table:
        """Return ``query_id, branch, leaf`` for the exact ``k`` nearest neighbours of each sampled query."""

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k(sample, batch, k).to_batches()

        ground_truth = _top_k(
            self.tree.rows.select("vec_id", "vector").mapInArrow(
                search_partition, RESULT_SCHEMA
            ),
            k,
        )
        return (
            self.tree.rows.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "branch", "leaf")
            .toArrow()
        )

    def _widen_in_top(
        self, sample: pa.Table, ground_truth: pa.Table, recall: float
    ) -> Calibration:
        query_ids = ground_truth["query_id"].to_numpy()
        branches = ground_truth["branch"].to_numpy()
        missing = [
            branches[query_ids == query_id] for query_id in sample["vec_id"].to_numpy()
        ]
        traversals = [
            self.tree.top.best_bins(vector)
            for vector in to_vector_matrix(sample, self.width)
        ]
        visits = 0
        while True:
            step = max(1, ceil(visits * (PROBE_GROWTH_FACTOR - 1)))
            missing = [
                unvisited[~np.isin(unvisited, list(islice(traversal, step)))]
                for unvisited, traversal in zip(missing, traversals)
            ]
            visits = visits + step
            achieved_recall = 1 - sum(map(len, missing)) / max(len(ground_truth), 1)
            if achieved_recall >= recall:
                return Calibration(visits, achieved_recall)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Index ``vectors``, calibrate the search to ``recall`` and run it for all ``queries``; see ``TreeIndex``.

    Each query is compared only with vectors of the same dimension.
    """
    with Workspace(queries.sparkSession) as workspace:
        # Materialise the queries: counting, sampling and searching each read them, and they may be filtered from a large table.
        queries = workspace.hold(
            _filter_valid_vectors(queries).withColumnRenamed("vector", "embedding")
        )
        indexes = (
            TreeIndex(vectors, config, width)
            for width in sorted(_count_rows_by_dimension(queries)) or [1]
        )
        return union_all(
            index.search(queries, k, index.calibrate(queries, k, recall).visits)
            for index in indexes
        )


def _count_rows_by_dimension(rows: DataFrame) -> dict[int, int]:
    return dict(_filter_valid_vectors(rows).groupBy(F.size("vector")).count().collect())


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    return vectors.filter(is_valid)


def _deduplicate_vectors(rows: DataFrame, width: int) -> DataFrame:
    return (
        _filter_valid_vectors(rows)
        .filter(F.size("vector") == width)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _find_top_k(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows, restricted to its ``leaves`` if that column is present.

    A matrix product selects candidates with a margin for rounding error, then exact distances rerank them.
    """
    if not len(rows) or not len(queries):
        return RESULT_ARROW_SCHEMA.empty_table()
    vectors = to_vector_matrix(rows, -1)
    ids = rows["vec_id"].to_numpy()
    squared_norms = np.square(vectors).sum(axis=1)
    kth = min(k, len(rows)) - 1
    results = []
    for batch in queries.to_batches(ceil(MAX_VALUES_PER_BATCH / vectors.size)):
        query_vectors = to_vector_matrix(batch, vectors.shape[1])
        query_ids = batch["vec_id"].to_numpy()
        allowed = query_ids[:, None] != ids
        if "leaves" in batch.column_names:
            allowed &= _build_visited_mask(batch["leaves"], rows["leaf"].to_numpy())
        approx_scores = squared_norms - 2 * (query_vectors @ vectors.T)
        error = FLOAT_TOLERANCE * np.add.outer(
            np.square(query_vectors).sum(axis=1), squared_norms
        )
        cutoffs = np.partition(np.where(allowed, approx_scores + error, np.inf), kth)[
            :, [kth]
        ]
        query_idx, row_idx = np.nonzero(allowed & ~(approx_scores - error > cutoffs))
        scores = np.sqrt(
            np.square(vectors[row_idx] - query_vectors[query_idx]).sum(axis=1)
        )
        top_idx = np.lexsort((ids[row_idx], scores, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (query_ids[query_idx[top_idx]], ids[row_idx[top_idx]], scores[top_idx])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=RESULT_ARROW_SCHEMA
    )


def _build_visited_mask(
    query_leaves: pa.ListArray, row_leaves: np.ndarray
) -> np.ndarray:
    """Return a queries-by-rows mask for one cell, true where the query probes the row's leaf."""
    flat_leaves, lengths = flatten_list_array(query_leaves)
    unique_leaves, leaf_idx = np.unique(
        np.append(flat_leaves, row_leaves), return_inverse=True
    )
    visited = np.zeros((len(lengths), len(unique_leaves)), bool)
    visited[
        np.repeat(np.arange(len(lengths)), lengths), leaf_idx[: len(flat_leaves)]
    ] = True
    return visited[:, leaf_idx[len(flat_leaves) :]]


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
