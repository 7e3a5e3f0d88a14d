"""Hard negative mining for embedding models: triplets of an anchor, a same-label positive and a high-scoring negative.

The positive and negative searches are both top-k searches within a score window, implemented as threshold joins.
A high threshold lets the index prune most of the work, and only windows with fewer than k hits are retried at a lower
one. Once a window has k hits above a threshold, no row below it can enter the top k, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.arrays import flatten_list_array
from productlake.llm.norm_bounded_index import ROUNDING_TOLERANCE, NormBoundedIndex
from productlake.llm.score_windows import ScoreWindows
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import union_all

BLOCK_COMPONENTS = 2**21
# Sized so that the partial scores for one index and one batch of anchors fit in a CPU core's cache.
ROWS_PER_INDEX, ANCHORS_AT_ONCE = 512, 128
ANCHORS_PER_INDEX = 2_048
# Scores and their differences fit in 64 bits for vectors with a norm below this limit.
MAX_NORM = 2.0**31
# Thresholds to try in order, as fractions of the range from a window's lower bound to its upper bound.
THRESHOLDS = (0.7, 0.35, 0.0)

_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "partner_id", "vec_id", "score"], pa.int64())
)
_WINDOW_KEYS = ["anchor_id", "partner_id"]


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives and negatives to mine, and a negative's score range as percentages of its positive's score.

    The upper bound excludes rows so similar that they are probably mislabelled. Each component x is quantised to the
    integer ``floor(scale * x)``, which makes scores and ties deterministic across machines.
    """

    positives: int = 5
    negatives: int = 3
    from_percent: int = 50
    to_percent: int = 95
    scale: float = 256


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine hard negative triplets from a DataFrame of (vec_id, embedding, label).

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The score is the inner product with the anchor. Rows are ranked by descending score, then by ascending id. An
    anchor's positives are the top-scoring other rows with the same label. Each positive gets the top-scoring rows with
    a different label in its score window, ranked from 1. A positive with a score below 0 has an empty window.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Valid rows are deduplicated by
    id, keeping the lowest label and vector. Shorter vectors are zero-padded. The result is empty if there are no valid
    rows. Raises ValueError if the vector norms are large enough for scores to overflow; use a lower scale in that case.

    Anchors and rows are joined in blocks of about ``block_components`` vector components each, one block of anchors at
    a time. At each threshold, only anchors that still have an unfilled window are included.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as workspace:
        quantised_df = workspace.hold(
            _quantise_vectors(vectors, is_anchor, config.scale)
        )
        stats_df = quantised_df.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)", "coalesce(max(norm), 0)"
        )
        num_rows, num_dims, max_norm = stats_df.first()
        if max_norm >= MAX_NORM:
            raise ValueError(
                f"At scale {config.scale}, scores would not fit into 64 bits."
            )
        # Downcast because the vectors are shuffled again at every threshold. No component exceeds its vector's norm.
        quantised_df = quantised_df.withColumn(
            "vector",
            F.col("vector").cast("array<short>" if max_norm < 2**15 else "array<int>"),
        )
        num_blocks = max(
            ceil(num_rows * num_dims / block_components),
            spark.sparkContext.defaultParallelism,
        )
        search = _AnchorSearch(
            quantised_df,
            quantised_df.filter("is_anchor"),
            num_blocks,
            ceil(block_components / num_dims),
            num_dims,
            workspace,
        )
        return Workspace(spark).hold(search.triples(config, max_norm))


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        F.col("embedding").cast("array<double>"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = typed_df.dropna(subset=["vec_id", "label"]).filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    )
    vector = F.transform(
        "embedding", lambda component: F.floor(component * scale)
    ).alias("vector")
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(F.struct("label", vector, "is_anchor")).alias("row")
    )
    norm_expr = (
        "sqrt(aggregate(row.vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    return deduplicated_df.selectExpr(
        "vec_id", "string(row.label) AS label", "row.vector", "row.is_anchor", norm_expr
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """Top-k similarity search of the anchors against all rows."""

    rows: DataFrame
    anchors: DataFrame
    blocks: int
    anchors_at_once: int
    width: int
    work: Workspace

    def triples(self, config: MiningConfig, max_norm: float) -> DataFrame:
        upper_bound_expr = (
            f"ceil(norm * {max_norm * (1 + ROUNDING_TOLERANCE)}D) AS high"
        )
        windows_df = self.anchors.selectExpr(
            "vec_id AS anchor_id", "vec_id AS partner_id", "0L AS low", upper_bound_expr
        )
        windows_df = self.fill(
            windows_df, config.positives, same_label=True
        ).selectExpr(
            "anchor_id",
            "vec_id AS partner_id",
            "score AS partner_score",
            f"(CAST(score AS decimal(20)) * {config.from_percent} + 99) DIV 100 AS low",
            f"CAST(score AS decimal(20)) * {config.to_percent} DIV 100 AS high",
        )
        return self.fill(
            windows_df.filter("low <= high"), config.negatives, same_label=False
        ).selectExpr(
            "anchor_id",
            "partner_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "partner_score AS positive_score",
            "score AS negative_score",
        )

    def fill(self, windows_df: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Join each window to the ``rank``, ``vec_id`` and ``score`` of its top-k rows between ``low`` and ``high``."""
        columns, completed_dfs = windows_df.columns, []
        for fraction in THRESHOLDS:
            (num_anchors,) = windows_df.agg(F.count_distinct("anchor_id")).first()
            if completed_dfs and not num_anchors:
                break
            thresholded_df = windows_df.withColumn(
                "threshold", F.expr(f"low + floor((high - low) * {fraction}D)")
            )
            num_batches = max(ceil(num_anchors / self.anchors_at_once), 1)
            batches = (
                thresholded_df.filter(
                    f"pmod(xxhash64(anchor_id), {num_batches}) = {batch_id}"
                )
                for batch_id in range(num_batches)
            )
            joined_df = self.work.hold_in_turns(
                self._join(batch_df, top_k, same_label) for batch_df in batches
            )
            is_complete = F.expr(f"threshold = low OR array_size(best) <=> {top_k}")
            completed_dfs.append(
                joined_df.filter(is_complete).select(*columns, F.inline("best"))
            )
            windows_df = joined_df.filter(~is_complete).select(*columns)
        return union_all(completed_dfs)

    def _join(self, windows_df: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Add each window's top-k rows that reach its threshold as ``best``. Each block emits at most k per window."""
        anchor_windows_df = windows_df.groupBy("anchor_id").agg(
            F.expr("collect_list(struct(partner_id, threshold, high)) AS windows")
        )
        queries = anchor_windows_df.hint("shuffle_hash").join(
            self.anchors.withColumnRenamed("vec_id", "anchor_id"), "anchor_id"
        )
        queries = queries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
        )
        # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references.
        columns = (F.col(name).alias(name) for name in ("vec_id", "label", "vector"))
        candidates = self.rows.select(
            F.expr(f"int(pmod(xxhash64(vec_id), {self.blocks})) AS block"), *columns
        )
        num_dims = self.width

        def join_block(block: pa.Table, anchors: pa.Table) -> pa.Table:
            has_empty_side = not (len(block) and len(anchors))
            return (
                _HIT_SCHEMA.empty_table()
                if has_empty_side
                else _search_block(block, anchors, num_dims, top_k, same_label)
            )

        schema = ", ".join(f"{name} long" for name in _HIT_SCHEMA.names)
        # Use one partition per block, since a block is far more expensive to process than its size in bytes suggests.
        candidates, queries = (
            df.repartitionById(self.blocks, "block").groupBy("block")
            for df in (candidates, queries)
        )
        hits_df = candidates.cogroup(queries).applyInArrow(join_block, schema)
        rank_expr = "row_number() OVER (PARTITION BY anchor_id, partner_id ORDER BY score DESC, vec_id) AS rank"
        ranked_df = hits_df.selectExpr("*", rank_expr).filter(f"rank <= {top_k}")
        top_hits_df = ranked_df.groupBy(*_WINDOW_KEYS).agg(
            F.expr("collect_list(struct(rank, vec_id, score)) AS best")
        )
        return windows_df.join(top_hits_df.hint("shuffle_hash"), _WINDOW_KEYS, "left")


def _search_block(
    rows: pa.Table, anchors: pa.Table, num_dims: int, top_k: int, same_label: bool
) -> pa.Table:
    """Return each window's top-k rows within one block. Rows are indexed in chunks, using the current thresholds.

    For positives, anchors are grouped by label and compared only to rows with one of their group's labels. For
    negatives they are grouped by threshold, so that one low threshold does not stop every index from pruning dimensions.
    """
    rows, unique_labels = rows.sort_by("vec_id"), pc.unique(rows["label"])
    ids = rows["vec_id"].to_numpy()
    anchor_ids = anchors["anchor_id"].to_numpy()
    labels, anchor_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (rows, anchors)
    )
    vectors, queries = (_matrix(table["vector"], num_dims) for table in (rows, anchors))
    window_counts = pc.list_value_length(anchors["windows"]).to_numpy()
    norms = np.maximum(anchors["norm"].to_numpy(), 1)
    window_table = pa.Table.from_struct_array(pc.list_flatten(anchors["windows"]))
    partner_ids, lower_bounds, upper_bounds = (
        window_table[name].to_numpy() for name in ("partner_id", "threshold", "high")
    )
    windows = ScoreWindows(window_counts, lower_bounds, upper_bounds, top_k)

    anchor_order = np.argsort(
        anchor_labels
        if same_label
        else windows.thresholds(np.arange(len(anchors))) / norms
    )
    for anchor_group in _iter_chunks(
        anchor_order, ANCHORS_AT_ONCE if same_label else ANCHORS_PER_INDEX
    ):
        candidates = (
            np.flatnonzero(np.isin(labels, anchor_labels[anchor_group]))
            if same_label
            else np.arange(len(rows))
        )
        for row_chunk in _iter_chunks(candidates, ROWS_PER_INDEX):
            index = NormBoundedIndex(
                vectors[row_chunk],
                (windows.thresholds(anchor_group) / norms[anchor_group]).min(),
            )
            for anchor_batch in _iter_chunks(anchor_group, ANCHORS_AT_ONCE):
                pair_mask = (
                    labels[row_chunk, None] == anchor_labels[anchor_batch]
                ) == same_label
                pair_mask &= ids[row_chunk, None] != anchor_ids[anchor_batch]
                row_indices, query_indices, scores = index.search(
                    queries[anchor_batch], windows.thresholds(anchor_batch), pair_mask
                )
                windows.offer(
                    anchor_batch[query_indices], ids[row_chunk[row_indices]], scores
                )
    window_indices, *hit_columns = windows.best()
    return pa.table(
        [
            np.repeat(anchor_ids, window_counts)[window_indices],
            partner_ids[window_indices],
            *hit_columns,
        ],
        _HIT_SCHEMA,
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = values
    return matrix
