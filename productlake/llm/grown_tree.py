"""A distributed k-means tree: the top tree is broadcast to every task, and its subtrees are stored as DataFrame rows.

The top tree is fitted on a bounded sample, so its leaves grow with the table. Each oversized leaf gets a subtree, which
a task fits on a bounded sample of that leaf, level by level until no leaf is oversized. Rows and queries descend
one level at a time by being cogrouped with the subtrees of their leaves.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from productlake.llm.arrays import flatten_list_array, to_list_array
from productlake.llm.kmeans_tree import KMeansTree
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import lookup_join

MIN_SAMPLES_PER_LEAF = 8
LEAF_OVERFLOW_FACTOR = 2
MAX_BINS_PER_BATCH = 2**18

_ROW_SCHEMA = "vec_id long, vector array<double>, branch long, leaf long"
_SUBTREE_SCHEMA = "leaf long, centers array<double>, firsts array<long>"
_BIN_SCHEMA = "vec_id long, leaf long, distance double"

# Transforms a batch of rows using a subtree whose node ids start at the given base id.
SubtreeFunction = Callable[[KMeansTree, int, pa.Table], pa.Table]


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. The top tree and each subtree are fitted on hash-based samples of about ``sample_values`` scalars.

    Every row is indexed. A leaf targets ``leaf_rows`` distinct vectors and is split if it has more than twice as
    many. A task compares about ``cell_rows`` vectors with at most about as many queries at a time.
    """

    branching: int = 32
    leaf_rows: int = 64
    sample_values: int = 2**22
    cell_rows: int = 2_048

    def sample_rows(self, dim: int) -> int:
        """Return the number of vectors to sample, with a minimum large enough to split a leaf."""
        return max(self.sample_values // dim, 4 * MIN_SAMPLES_PER_LEAF)

    def fit(self, sample: np.ndarray, rows: int) -> KMeansTree:
        """Fit a tree sized for ``rows`` rows, as deep as the sample allows."""
        leaf_size = max(
            min(MIN_SAMPLES_PER_LEAF, self.leaf_rows),
            self.leaf_rows * len(sample) / max(rows, 1),
        )
        return KMeansTree.fit(sample, leaf_size, self.branching)


class DistributedKMeansTree:
    """A k-means tree over ``count`` rows of ``(vec_id, vector)`` with unique ids and ``dim`` dimensions.

    ``rows`` holds the input rows with their final ``leaf`` and their ``branch``, which is their leaf in the ``top``
    tree. ``levels`` holds one DataFrame of subtrees for each level below the top tree.
    """

    def __init__(self, vectors: DataFrame, count: int, dim: int, config: IndexConfig):
        spark = vectors.sparkSession
        self._width = dim
        self._shape = config
        self._work = Workspace(spark)
        self.top = config.fit(
            to_vector_matrix(
                sample_by_hash(vectors, count, config.sample_rows(dim)), dim
            ),
            count,
        )
        self._sent_top = top_broadcast = spark.sparkContext.broadcast(vars(self.top))

        def assign_branch(vector: pa.Array) -> pa.Array:
            return pa.array(
                KMeansTree(**top_broadcast.value).leaves_of(
                    flatten_list_array(vector)[0].reshape(-1, dim)
                )
            )

        assigned = vectors.withColumn(
            "branch", F.arrow_udf(assign_branch, "long")("vector")
        )
        workspace = Workspace(spark)
        self.rows = workspace.hold(assigned).withColumn("leaf", F.col("branch"))
        self.levels = []
        while (subtrees := self._next_level()) is not None:
            self.levels.append(subtrees)
            with workspace as prev_workspace:
                reassigned = _apply_subtrees(
                    subtrees,
                    self.rows,
                    _assign_leaves,
                    _ROW_SCHEMA,
                    config.sample_rows(dim),
                    prev_workspace,
                )
                self.rows = (workspace := Workspace(spark)).hold(reassigned)

    def best_leaves(
        self, queries: DataFrame, visits: int, work: Workspace
    ) -> DataFrame:
        """Return ``(vec_id, leaf)`` for the ``visits`` most promising leaves per query. ``queries`` must be materialized.

        Each subtree that a query reaches is searched best-bin-first, and the bins with the nearest centroids advance.
        """
        top_broadcast = self._sent_top
        probe = partial(_probe_leaves, visits)
        batch_size = ceil(MAX_BINS_PER_BATCH / visits)

        def probe_top_tree(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in pa.table(batch).to_batches(batch_size)
            ):
                yield from probe(
                    KMeansTree(**top_broadcast.value), 0, chunk
                ).to_batches()

        # Queries are small but each needs a tree traversal, so their partitions must not be coalesced by size.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bins = queries.repartition(num_partitions, "vec_id").mapInArrow(
            probe_top_tree, _BIN_SCHEMA
        )
        for subtrees in self.levels:
            bins = _apply_subtrees(
                subtrees,
                work.hold(bins).join(queries, "vec_id"),
                probe,
                _BIN_SCHEMA,
                batch_size,
                work,
            )
            ranked = bins.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY vec_id ORDER BY distance, leaf) AS place",
            )
            bins = ranked.where(F.col("place") <= visits).drop("place")
        return bins.drop("distance")

    def _next_level(self) -> DataFrame | None:
        """Fit subtrees for any oversized leaves. Duplicate vectors count once, since no tree can separate them."""
        config, dim = self._shape, self._width
        rows = self.rows.withColumn("ticket", F.xxhash64("leaf", "vector"))
        leaf_sizes = rows.groupBy("leaf").agg(F.count_distinct("ticket").alias("size"))
        if (
            oversized := self._work.hold(
                leaf_sizes.where(
                    F.col("size") > LEAF_OVERFLOW_FACTOR * config.leaf_rows
                )
            )
        ).isEmpty():
            return None

        def fit_subtree(sample: pa.Table) -> pa.Table:
            tree = config.fit(to_vector_matrix(sample, dim), sample["size"][0].as_py())
            tree_columns = {
                name: to_list_array(values.ravel(), [values.size])
                for name, values in vars(tree).items()
            }
            return pa.table({"leaf": sample["leaf"][:1], **tree_columns})

        sampled = lookup_join(rows, oversized, ["leaf"], "inner").where(
            f"pmod(ticket, size) < {config.sample_rows(dim)}"
        )
        fitted = (
            sampled.select("leaf", "size", "vector")
            .distinct()
            .groupBy("leaf")
            .applyInArrow(fit_subtree, _SUBTREE_SCHEMA)
        )
        # An id collision between two subtrees is harmless: a query would only scan a few extra rows.
        with_base_ids = fitted.where("size(firsts) > 2").withColumn(
            "base", F.shiftrightunsigned(F.xxhash64("leaf"), 2)
        )
        return (
            None if (subtrees := self._work.hold(with_base_ids)).isEmpty() else subtrees
        )


def in_lanes(
    many: DataFrame, few: DataFrame, key: str, lane_rows: int, work: Workspace
) -> PandasCogroupedOps:
    """Cogroup on a salted key: split ``many`` into groups of about ``lane_rows`` and replicate the key's ``few`` to each."""
    salt_counts = work.hold(
        many.groupBy(key).agg(F.ceil(F.count("*") / lane_rows).alias("lanes"))
    )
    salted = lookup_join(many, salt_counts, [key], "inner").withColumn(
        "lane", F.expr("pmod(xxhash64(vec_id), lanes)")
    )
    replicated = lookup_join(few, salt_counts, [key], "inner").withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    return (
        salted.drop("lanes")
        .groupBy(key, "lane")
        .cogroup(replicated.drop("lanes").groupBy(key, "lane"))
    )


def sample_by_hash(rows: DataFrame, count: int, limit: int) -> pa.Table:
    """Sample at most ``limit`` of the ``count`` rows by id hash. Prefiltering stops each task from sending ``limit`` rows."""
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1)))
    return (
        rows.where(sample_key < 2 * limit + 64)
        .orderBy(sample_key, "vec_id")
        .limit(limit)
        .toArrow()
    )


def to_vector_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Convert the ``vector`` column to a matrix with one row per vector."""
    return flatten_list_array(rows["vector"])[0].reshape(len(rows), dim)


def _apply_subtrees(
    subtrees: DataFrame,
    rows: DataFrame,
    func: SubtreeFunction,
    schema: str,
    lane_rows: int,
    work: Workspace,
) -> DataFrame:
    """Apply ``func`` to the rows whose leaf has a subtree, and pass the other rows through."""

    def apply_to_group(group: pa.Table, subtree: pa.Table) -> pa.Table:
        if not len(group):
            return pa.table({})
        centers, child_offsets = (
            flatten_list_array(subtree[name])[0] for name in ("centers", "firsts")
        )
        return func(
            KMeansTree(centers.reshape(len(child_offsets) - 1, -1), child_offsets),
            subtree["base"][0].as_py(),
            group,
        )

    matched, unmatched = (
        lookup_join(rows, subtrees.select("leaf"), ["leaf"], how)
        for how in ("left_semi", "left_anti")
    )
    transformed = in_lanes(matched, subtrees, "leaf", lane_rows, work).applyInArrow(
        apply_to_group, schema
    )
    return transformed.union(unmatched.select(transformed.columns))


def _assign_leaves(tree: KMeansTree, base: int, rows: pa.Table) -> pa.Table:
    leaves = base + tree.leaves_of(to_vector_matrix(rows, -1))
    return rows.select(["vec_id", "vector", "branch"]).append_column(
        "leaf", pa.array(leaves)
    )


def _probe_leaves(
    visits: int, tree: KMeansTree, base: int, queries: pa.Table | pa.RecordBatch
) -> pa.Table:
    bins = []
    for query_id, vector in zip(
        queries["vec_id"].to_numpy(), to_vector_matrix(queries, -1)
    ):
        nodes = np.fromiter(islice(tree.best_bins(vector), visits), np.int64)
        bins.append(
            (
                np.full(len(nodes), query_id),
                base + nodes,
                np.square(tree.centers[nodes] - vector).sum(axis=1),
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*bins)],
        names=["vec_id", "leaf", "distance"],
    )
