"""Exact substring deduplication: remove long passages that already occur earlier in the corpus.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022): all occurrences of a substring
are adjacent in a suffix array. The array for a whole corpus does not fit on one machine, so it is built in shards:

1. A suffix's anchor (its minimizer) is the short substring with the lowest hash in its first ``length`` bytes. Suffixes
   with the same prefix share an anchor. Consecutive suffixes usually do too, so they are shuffled as one fragment.
2. Anchors are counted across the corpus. An anchor that occurs once cannot be part of a duplicate and is dropped. The
   remaining fragments are partitioned into shards by anchor.
3. Each shard sorts its suffixes bucket by bucket (``suffix_sort``). Among suffixes with the same prefix, all but the
   earliest are duplicates. Hashes are only used for partitioning; equality is decided on the bytes.
4. An anchor too frequent for one shard is salted across several. The earliest occurrences from each of those shards go
   through all steps again with longer anchors, until all remaining duplicates have been compared within one shard.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from productlake.llm.arrays import (
    concat_ranges,
    get_bytes_and_offsets,
    find_run_starts,
    iter_slices,
)
from productlake.llm.expressions import let
from productlake.llm.suffix_sort import SuffixSorter
from productlake.llm.words import GOLDEN_GAMMA, mix64
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import lookup_join, union_all

SHARD_BYTES = 2**20
CHUNKS_PER_SHARD = 8
POSITION_BITS = 26

_DOCUMENT_KEY = ["doc", "variant"]
_RUNS_SCHEMA = "piece long, start int, size int, anchor long, occurrences int"
_MATCHES_SCHEMA = "doc long, variant long, offset long, size long, content binary"


def find_repeats(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each ``(doc_id, text)`` row, treating text as UTF-8 bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs earlier, either in a document with
    a lower id or at a lower offset in the same document. Matches never cross documents, may overlap, and are evaluated
    against the original input. ``spans`` lists the maximal removed ranges as (start, stop), in order, and ``kept``
    holds the remaining bytes; see ``decode_kept_text``.

    Null text is treated as empty, and text of any length is processed in overlapping chunks. Duplicate rows count as
    one document, and each gets that document's result. Null ids sort last. Different texts with the same id are
    ordered by hash.
    """
    if not 0 < 4 * CHUNKS_PER_SHARD * length <= shard_bytes <= 2**POSITION_BITS:
        raise ValueError(
            f"A shard must hold from {4 * CHUNKS_PER_SHARD} positive lengths to {2**POSITION_BITS} bytes."
        )
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(F.isnull("doc_id"), content).alias("variant"),
        content.alias("content"),
    )
    with Workspace(docs.sparkSession) as workspace:
        chunks = _chunk_documents(docs, length, shard_bytes // CHUNKS_PER_SHARD)
        spans = Workspace(docs.sparkSession).hold(
            _merge_spans(
                union_all(_find_duplicate_spans(chunks, length, shard_bytes, workspace))
            )
        )
    span_bounds = {
        name: F.coalesce(name, F.array().cast("array<long>"))
        for name in ("starts", "stops")
    }
    return (
        lookup_join(docs, spans, _DOCUMENT_KEY)
        .withColumns(span_bounds)
        .select(
            "doc_id",
            F.length("content").cast("long").alias("n_bytes"),
            F.expr(
                "zip_with(starts, stops, (start, stop) -> named_struct('start', start, 'stop', stop)) AS spans"
            ),
            let(F.col("content"), _remove_spans).alias("kept"),
        )
    )


def decode_kept_text(column: Column | str = "kept") -> Column:
    """Decode the retained bytes as UTF-8. Partial characters left by a removed span become U+FFFD."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def _chunk_documents(docs: DataFrame, length: int, stride: int) -> DataFrame:
    """Split documents into overlapping chunks so that each substring of ``length`` bytes lies in exactly one chunk."""
    offsets_expr = (
        f"explode(sequence(0L, length(content) - {length}, {stride})) AS offset"
    )
    exploded = docs.filter(F.length("content") >= length).selectExpr(
        *_DOCUMENT_KEY, offsets_expr, "content"
    )
    return exploded.withColumn(
        "content", F.expr(f"substring(content, offset + 1, {stride + length - 1})")
    )


def _find_duplicate_spans(
    chunks: DataFrame, length: int, shard_bytes: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the spans to remove, one DataFrame per pass, widening the anchors between passes."""
    width = ceil(length / 3)
    for seed in count():
        chunks = chunks.withColumn("piece", F.xxhash64(*_DOCUMENT_KEY, "offset"))
        candidates = _find_candidate_runs(
            chunks,
            partial(_find_anchor_runs, length, width, seed),
            shard_bytes,
            workspace,
        )
        fragments = _extract_fragments(chunks, candidates).filter(
            F.length("content") >= length
        )
        matches = workspace.hold(
            _by_shard(fragments).applyInArrow(
                lambda shard: _search_shard(shard, length), _MATCHES_SCHEMA
            )
        )
        yield matches.filter("content IS NULL").drop("content")
        chunks = matches.filter("content IS NOT NULL").drop("size")
        if chunks.isEmpty():
            return
        width = length - (length - width) // 4


def _find_candidate_runs(
    chunks: DataFrame, find_runs: partial, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return, per chunk, the ``runs`` of suffixes whose anchor occurs more than once, each assigned to a shard."""
    with Workspace(chunks.sparkSession) as scratch:
        runs = scratch.hold(
            chunks.select("piece", "content").mapInArrow(
                lambda batches: find_runs(batches), _RUNS_SCHEMA
            )
        )
        anchor_stats = runs.groupBy("anchor").agg(
            F.sum("occurrences").alias("occurrences"), F.sum("size").alias("load")
        )
        repeated_anchors = scratch.hold(
            anchor_stats.filter("occurrences > 1").drop("occurrences")
        )
        num_shards = ceil(
            (repeated_anchors.agg(F.sum("load")).first()[0] or 1) / shard_bytes
        )
        salt_expr = f"pmod(xxhash64(piece, start), ceil(load / {shard_bytes}))"
        sharded_runs = lookup_join(
            runs, repeated_anchors.hint("shuffle_hash"), ["anchor"], "inner"
        ).selectExpr(
            "piece",
            f"struct(start, size, (pmod(anchor, {num_shards}) + {salt_expr}) % {num_shards} AS shard, "
            f"load > {shard_bytes} AS is_spread) AS run",
        )
        chunk_runs = sharded_runs.groupBy("piece").agg(
            F.collect_set("run").alias("runs"), F.count("*").alias("listings")
        )
        return workspace.hold(
            chunk_runs.selectExpr(
                "piece", "runs", "listings > size(runs) AS is_repeated"
            )
        )


def _extract_fragments(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the bytes of each candidate run once. Only chunks of duplicate rows need a shuffle to deduplicate."""

    def build_fragments(content: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: F.struct(
                (F.col("offset") + run["start"]).alias("offset"),
                F.substring(content, run["start"] + 1, run["size"]).alias("content"),
                run["shard"].alias("shard"),
                run["is_spread"].alias("is_spread"),
            ),
        )

    matched_chunks = lookup_join(
        chunks, candidates.hint("shuffle_hash"), ["piece"], "inner"
    )
    matched_chunks = matched_chunks.filter("NOT is_repeated").union(
        matched_chunks.filter("is_repeated").distinct()
    )
    return matched_chunks.select(
        *_DOCUMENT_KEY, F.inline(let(F.col("content"), build_fragments))
    )


def _by_shard(fragments: DataFrame) -> GroupedData:
    """Group fragments by shard with an explicit partition count.

    Suffix sorting costs far more per byte than adaptive query execution assumes, so it must not coalesce the partitions.
    """
    num_partitions = int(
        fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return fragments.repartition(num_partitions, "shard").groupBy("shard")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return their ``starts`` and ``stops`` per document."""
    span_bounds = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_list(offset)) AS opened"),
        F.expr("sort_array(collect_list(offset + size)) AS closed"),
    )
    return span_bounds.selectExpr(
        *_DOCUMENT_KEY,
        "filter(opened, (start, n) -> (start <= get(closed, n - 1)) IS NOT TRUE) AS starts",
        "filter(closed, (stop, n) -> (get(opened, n + 1) <= stop) IS NOT TRUE) AS stops",
    )


def _remove_spans(content: Column) -> Column:
    part_starts = F.expr("array_prepend(stops, 0L)")
    part_stops = F.array_append("starts", F.length(content).cast("long"))
    parts = F.zip_with(
        part_starts,
        part_stops,
        lambda start, stop: F.substring(content, start + 1, stop - start),
    )
    # The casts preserve the bytes, and array_join copies each part only once, unlike repeated concatenation.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _find_anchor_runs(
    length: int, width: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive suffixes sharing an anchor, with each run's byte range and anchor occurrence count."""
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_slices(full_batch["content"])
    ):
        content, offsets = get_bytes_and_offsets(batch["content"])
        hashes = _hash_substrings(content, width, seed)
        hashes_with_positions = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minima(hashes_with_positions, length - width + 1)
        starts = np.union1d(find_run_starts(minimizers), offsets[:-1])
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(minimizers)),
            offsets[chunk_indices + 1] - length + 1,
        )
        starts, stops, chunk_indices = (
            column[starts < stops] for column in (starts, stops, chunk_indices)
        )
        anchors = mix64(hashes[minimizers[starts] % 2**POSITION_BITS]).view(np.int64)
        first_indices = find_run_starts(chunk_indices, anchors)
        last_indices = np.append(first_indices[1:], len(starts)) - 1
        yield pa.record_batch(
            {
                "piece": batch["piece"].take(chunk_indices[first_indices]),
                "start": (starts - offsets[chunk_indices])[first_indices].astype(
                    np.int32
                ),
                "size": (
                    stops[last_indices] - starts[first_indices] + length - 1
                ).astype(np.int32),
                "anchor": anchors[first_indices],
                "occurrences": (last_indices - first_indices + 1).astype(np.int32),
            }
        )


def _hash_substrings(content: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position by combining the hashes of two shorter substrings that cover them."""
    current_width = min(width, 8)
    words = np.ndarray(
        len(content) - current_width + 1, "<u8", np.pad(content, (0, 8)), strides=1
    )
    hashes = (words << np.uint64(8 * (8 - current_width))) + np.uint64(seed)
    while True:
        hashes *= np.uint64(GOLDEN_GAMMA)
        if current_width == width:
            return hashes
        step = min(current_width, width - current_width)
        hashes = (hashes ^ hashes >> 32)[:-step] + hashes[step:]
        current_width = current_width + step


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _search_shard(fragments: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans (null content) and spans that may occur earlier in another shard (with content)."""
    fragments = fragments.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    # Dictionary-encode the fragments so that identical ones appear only once in the text to be sorted.
    encoded = fragments["content"].combine_chunks().dictionary_encode()
    (text, offsets), codes = (
        get_bytes_and_offsets(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    suffix_counts = np.diff(offsets) - length + 1
    leaders = _find_group_leaders(
        text, concat_ranges(offsets[:-1], suffix_counts), length
    )

    counts = suffix_counts[codes]
    positions = concat_ranges(offsets[codes], counts)
    corpus_order = concat_ranges(_corpus_positions(fragments), counts)
    earliest = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(earliest, leaders[positions], corpus_order)
    is_duplicate = corpus_order > earliest[leaders[positions]]
    fragment_starts = np.append(0, np.cumsum(counts))

    def build_spans(mask: np.ndarray, with_content: bool) -> pa.Table:
        bounds = np.union1d(find_run_starts(mask), fragment_starts)
        starts = bounds[:-1][mask[bounds[:-1]]]
        sizes = np.diff(bounds)[mask[bounds[:-1]]] + length - 1
        rows = np.searchsorted(fragment_starts, starts, "right") - 1
        contents = (
            [
                text[pos : pos + size].tobytes()
                for pos, size in zip(positions[starts], sizes)
            ]
            if with_content
            else None
        )
        columns = {name: fragments[name].take(rows) for name in _DOCUMENT_KEY}
        columns |= dict(
            offset=fragments["offset"].to_numpy()[rows]
            + starts
            - fragment_starts[rows],
            size=sizes,
        )
        return pa.table(
            columns
            | dict(content=pa.array(contents or [None] * len(starts), pa.binary()))
        )

    is_unresolved = np.repeat(fragments["is_spread"].to_numpy(), counts) & ~is_duplicate
    return pa.concat_tables(
        [build_spans(is_duplicate, False), build_spans(is_unresolved, True)]
    )


def _find_group_leaders(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each suffix to the first suffix in the suffix array that has the same ``length``-byte prefix."""
    leaders = np.zeros(len(text), np.int64)
    for suffixes, is_group_start in SuffixSorter(text, length).buckets(starts):
        leaders[suffixes] = suffixes[is_group_start][np.cumsum(is_group_start) - 1]
    return leaders


def _corpus_positions(fragments: pa.Table) -> np.ndarray:
    """Return a sort key per fragment from its document's rank and its byte offset. Input must be sorted by document."""
    is_doc_start = np.zeros(len(fragments), np.int64)
    is_doc_start[
        find_run_starts(*(fragments[name].to_numpy() for name in _DOCUMENT_KEY))
    ] = 1
    return (np.cumsum(is_doc_start) << 32) + fragments["offset"].to_numpy()
