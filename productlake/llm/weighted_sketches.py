"""Compute corpus-wide TF-IDF weights for word shingles and build weighted MinHash sketches from them.

Texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingle counts and shuffles
them packed by hash range, so a shingle that occurs in every document does not become a hot key. Each range sums its
counts and returns only the shingles that occur in multiple texts; all others have a document frequency of 1.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from productlake.llm.arrays import (
    flatten_list_array,
    find_run_starts,
    iter_slices,
    to_list_array,
)
from productlake.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64
from productlake.llm.workspace import Workspace

BLOCK_BYTES = 6 * 2**20
MIN_BLOCK_BYTES = 2**18
SHINGLES_PER_BATCH = 128
PARITY_WORDS = 16
ROUNDING_TOLERANCE = 1e-6

ROW_HASH_EXPR = "xxhash64(doc_id, text) AS ticket"
COUNTS_SCHEMA = "part int, block int, shingles array<long>, counts array<long>"
FREQUENCIES_SCHEMA = "block int, shingles array<long>, counts array<long>"
SKETCHES_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "centrality": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float32()),
        "parities": pa.list_(pa.int64()),
        "rarest": pa.list_(pa.struct({"shingle": pa.int64(), "reach": pa.float64()})),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with weighted Jaccard similarity ``s`` share a bucket with probability ``1 - (1 - s**rows)**bands``.
    The defaults miss one pair in 13,000 at the threshold, and one in two billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive."
            )

    @property
    def floor(self) -> float:
        """The threshold minus a tolerance, so that rounding error never drops a pair exactly at the threshold."""
        return self.threshold * (1 - ROUNDING_TOLERANCE)


def idf_weights(counts: np.ndarray, texts: int) -> np.ndarray:
    """Return the square root of the smoothed IDF for document frequencies ``counts`` in a corpus of size ``texts``.

    Near duplicates inflate the frequency of their shared shingles. Without the square-root damping, a text's few
    edits would gain weight the more often it is copied, and the largest duplicate clusters would go undetected.
    """
    return np.sqrt(1 + np.log((1 + texts) / (1 + counts)))


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` samples, each matching between two sets with probability equal to their weighted Jaccard index.

    Implements Ioffe's "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The random
    numbers are derived by hashing the shingle and sample index, so they are consistent across texts.
    """
    seeds = mix64(np.arange(1, 3 * count + 1, dtype=np.uint64)).reshape(3, 1, count)
    min_log_a = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    sample_indices = np.arange(count)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        batch = shingles[start : start + SHINGLES_PER_BATCH].view(np.uint64)
        bits = (mix64(seeds + batch[:, None]).view(np.uint32) >> 9).view(np.int32)
        uniform = (bits.astype(np.float32) + 0.5) * 2.0**-23
        r, c = -np.log(uniform[:2, :, :count] * uniform[:2, :, count:])
        beta = uniform[2, :, :count]
        t = np.floor(
            np.log(weights[start : start + SHINGLES_PER_BATCH, None]) / r + beta
        )
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=0)
        batch_samples = batch[min_indices] + t[min_indices, sample_indices].astype(
            np.int64
        ).view(np.uint64) * np.uint64(GOLDEN_GAMMA)
        samples = np.where(
            log_a[min_indices, sample_indices] < min_log_a, batch_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[min_indices, sample_indices])
    return mix64(samples ^ seeds[0, 0])


def sketch_texts(
    texts: DataFrame,
    chosen: DataFrame,
    likeness: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Sketch the distinct ``(doc_id, text)`` rows that match ``chosen`` on ``doc_id`` and ``ROW_HASH_EXPR``.

    ``chosen`` also provides their size in ``bytes`` and a unique ``text_id`` for each sketch. Rows are partitioned
    by row hash (``ticket``), so neither duplicate texts nor duplicate ids cause skew.

    Each sketch has the text's ``total`` weight, the portion ``shared`` with any other text, the sorted shared
    ``shingles`` and their ``weights``, a ``parities`` bitmap in which each of them toggles one bit, one LSH bucket per
    band, and a ``centrality`` score that is highest for the source text of a duplicate cluster. ``rarest`` is the
    prefix filter: every near duplicate contains one of these shingles, each stored with its suffix weight as
    ``reach``. Similarity is bounded by ``shared / total``, so texts with a ratio below the threshold are omitted.
    """
    num_texts, total_bytes = chosen.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(
        1,
        ceil(total_bytes / BLOCK_BYTES),
        min(4 * shuffle_partitions, total_bytes // MIN_BLOCK_BYTES),
    )
    block = F.pmod("ticket", F.lit(num_blocks)).cast("int").alias("block")
    by_block = (
        texts.selectExpr("doc_id", "text", ROW_HASH_EXPR)
        .select(block, "*")
        .groupBy("block")
    )
    ids = chosen.select(block, "doc_id", "ticket", "text_id")

    # Count and sketch in a single query so that both steps reuse the same shuffle of the texts.
    texts_with_ids = by_block.cogroup(ids.groupBy("block"))
    counts = texts_with_ids.applyInArrow(
        lambda block_texts, known: _count(likeness, num_blocks, block_texts, known),
        COUNTS_SCHEMA,
    )
    frequencies = counts.groupBy("part").applyInArrow(
        _sum_shingle_counts, FREQUENCIES_SCHEMA
    )
    texts_with_frequencies = by_block.cogroup(
        ids.unionByName(frequencies, allowMissingColumns=True).groupBy("block")
    )
    sketches = texts_with_frequencies.applyInArrow(
        lambda block_texts, known: _sketch_block(
            likeness, num_texts, block_texts, known
        ),
        from_arrow_schema(SKETCHES_SCHEMA),
    )
    return workspace.hold(sketches)


def _term_counts(
    block: pa.Table, known: pa.Table, shingle_words: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return the text id, sorted distinct shingles and term frequencies for each selected text in a block."""
    selected_ids = known.select(["doc_id", "ticket", "text_id"])
    block = block.join(
        selected_ids, ["doc_id", "ticket"], join_type="inner", use_threads=False
    )
    term_counts = []
    for chunk in iter_slices(block["text"]):
        ids = block["text_id"][chunk].to_pylist()
        rows, shingles = TokenizedTexts(block["text"][chunk].to_pylist()).shingles(
            shingle_words
        )
        shingles_per_text = np.split(
            shingles.view(np.int64), np.searchsorted(rows, np.arange(1, len(ids)))
        )
        term_counts += [
            (text_id, *np.unique(hashes, return_counts=True))
            for text_id, hashes in zip(ids, shingles_per_text)
            if len(hashes)
        ]
    return term_counts


def _count(
    likeness: SimilarityConfig, num_partitions: int, block: pa.Table, known: pa.Table
) -> pa.Table:
    shingles_per_text = [
        shingles
        for _, shingles, _ in _term_counts(block, known, likeness.shingle_words)
    ]
    shingles, counts = np.unique(
        np.concatenate([np.empty(0, np.int64), *shingles_per_text]), return_counts=True
    )
    partition_ids = ((shingles >> 32) * num_partitions >> 32).astype(np.int32)
    starts = find_run_starts(partition_ids)
    lengths = np.diff(starts, append=len(partition_ids))
    return pa.table(
        {
            "part": partition_ids[starts],
            "block": pa.repeat(block["block"][0], len(starts)),
            "shingles": to_list_array(shingles, lengths),
            "counts": to_list_array(counts, lengths),
        }
    )


def _sum_shingle_counts(part: pa.Table) -> pa.Table:
    shingles, lengths = flatten_list_array(part["shingles"])
    _, shingle_indices = np.unique(shingles, return_inverse=True)
    counts = np.bincount(shingle_indices, flatten_list_array(part["counts"])[0]).astype(
        np.int64
    )[shingle_indices]
    is_shared = counts > 1
    lengths = np.add.reduceat(is_shared, np.cumsum(lengths) - lengths, dtype=np.int64)
    frequency_cols = {
        "shingles": to_list_array(shingles[is_shared], lengths),
        "counts": to_list_array(counts[is_shared], lengths),
    }
    return pa.table({"block": part["block"], **frequency_cols}).filter(lengths > 0)


def _sketch_block(
    likeness: SimilarityConfig, texts: int, block: pa.Table, known: pa.Table
) -> pa.Table:
    shared_shingles = flatten_list_array(known["shingles"])[0]
    frequencies = flatten_list_array(known["counts"])[0]
    if not len(shared_shingles):
        return SKETCHES_SCHEMA.empty_table()
    order = np.argsort(shared_shingles)
    shared_shingles = shared_shingles[order]
    frequencies = frequencies[order]
    sketches = []
    for text_id, shingles, term_frequencies in _term_counts(
        block, known, likeness.shingle_words
    ):
        indices = np.searchsorted(shared_shingles, shingles) % len(shared_shingles)
        is_shared = shared_shingles[indices] == shingles
        doc_frequencies = np.where(is_shared, frequencies[indices], 1)
        weights = (term_frequencies * idf_weights(doc_frequencies, texts)).astype(
            np.float32
        )
        total_weight = weights.sum(dtype=float)
        shared_weight = weights[is_shared].sum(dtype=float)
        if shared_weight >= likeness.floor * total_weight:
            samples = weighted_minhash(
                shingles, weights, likeness.bands * likeness.rows
            )
            buckets = samples.reshape(likeness.bands, -1).sum(axis=1).view(np.int64)
            centrality = np.log(doc_frequencies).sum() * shared_weight / total_weight
            shingles = shingles[is_shared]
            weights = weights[is_shared]
            prefilters = _parity_bitmap(shingles), _rarest_shingle_prefix(
                shingles,
                weights,
                doc_frequencies[is_shared],
                likeness.floor * total_weight,
            )
            values = (
                text_id,
                total_weight,
                shared_weight,
                centrality,
                buckets,
                shingles,
                weights,
                *prefilters,
            )
            sketches.append(dict(zip(SKETCHES_SCHEMA.names, values)))
    return pa.Table.from_pylist(sketches, SKETCHES_SCHEMA)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    flip_counts = np.bincount(
        shingles % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    return np.packbits(flip_counts % 2).view(np.int64)


def _rarest_shingle_prefix(
    shingles: np.ndarray, weights: np.ndarray, counts: np.ndarray, min_weight: float
) -> list[tuple[int, float]]:
    """Return (shingle, suffix weight) pairs, rarest first, while the suffix weight is at least ``min_weight``."""
    order = np.argsort(counts, kind="stable")
    suffix_weights = np.cumsum(weights[order][::-1], dtype=float)[::-1]
    return list(
        zip(
            shingles[order][suffix_weights >= min_weight].tolist(),
            suffix_weights.tolist(),
        )
    )
