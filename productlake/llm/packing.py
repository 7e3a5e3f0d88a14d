"""Pack documents into training sequences, splitting only those longer than one sequence."""

from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil, inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from productlake.llm.arrays import iter_slices
from productlake.llm.bin_completion import pack_counts
from productlake.llm.expressions import text_or_empty
from productlake.llm.tokens import Encoder
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import split_by_bloom_filter

ID_TYPE = np.dtype("<u4")
PLACEMENT_COLUMNS = ("sequence_id", "offset")
SHARDING_GROUP_SIZE = 16


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise ``(doc_id, text)`` rows and return one ``(doc_id, piece, start, length, ids)`` row per chunk.

    ``end_id`` is appended to each document's tokens. Documents longer than ``capacity`` tokens are split into chunks
    of that length, of which the first may be shorter. ``piece`` is the chunk index, and ``ids`` holds the token ids as
    little-endian uint32. The tokenizer file is read on the driver.

    Null text is treated as empty. Every row is chunked independently, even if its id is null or duplicated. Each text
    is encoded in full, so a task needs enough memory for all tokens of its longest text. Other columns are ignored,
    and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            encoder = encoder or Encoder(tokenizer_json.value)
            chunks = []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype(
                    ID_TYPE, copy=False
                )
                for chunk_idx, end in enumerate(
                    reversed(range(len(ids), 0, -capacity))
                ):
                    start = max(end - capacity, 0)
                    chunks.append(
                        (
                            row_idx,
                            chunk_idx,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            row_indices, chunk_indices, *rest = zip(*chunks)
            columns = (
                batch["doc_id"].take(list(row_indices)),
                pa.array(chunk_indices, pa.int32()),
                *map(pa.array, rest),
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    shard_rows: int | None = 16_384,
    steps_per_piece: int | None = 4,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, using as few sequences as the search can find.

    Chunks are hash-partitioned into shards of about ``shard_rows`` rows, each a representative sample of the lengths.
    Each shard is packed by best fit, then improved by bin completion for up to ``steps_per_piece`` steps per chunk.
    The step limit only bounds the search; it never leaves a chunk unassigned. ``None`` disables either limit. With
    both disabled, a single task searches until it proves the packing optimal, which only suits small tables.

    All input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Chunks
    of equal length are assigned in hash order, so reruns are deterministic. The exception is when more than
    ``SHARDING_GROUP_SIZE`` chunks share a document id, chunk index and length: these are sharded by row position to
    avoid skew. A chunk whose length is null, below 1 or above ``capacity`` gets a null placement. Empty input returns
    no rows.
    """
    workspace = Workspace(chunks.sparkSession)
    chunks = workspace.hold(chunks.drop(*PLACEMENT_COLUMNS))
    num_chunks = max(chunks.count(), 1)
    shard_rows = shard_rows or num_chunks
    max_steps = inf if steps_per_piece is None else steps_per_piece * shard_rows
    shard = F.pmod("ticket", F.lit(ceil(num_chunks / shard_rows)))
    length = (
        F.when(F.col("row.length").between(1, capacity), F.col("row.length"))
        .otherwise(0)
        .cast("long")
    )
    sharded = _with_shard_hash(chunks, workspace).withColumns(
        {"shard": shard, "size": length}
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("ticket", "ascending")])
        num_invalid, *counts = np.bincount(
            rows["size"].to_numpy(), minlength=capacity + 1
        ).tolist()
        bins = pack_counts([0, *counts], max_steps)
        sizes = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_ids = np.repeat(
            np.arange(len(bins)),
            np.array([len(bin_items) for bin_items in bins], np.int64),
        )
        starts = np.cumsum(sizes) - sizes
        placements = (rows["shard"][0].as_py() << 32) + bin_ids, starts - starts[
            np.searchsorted(bin_ids, bin_ids)
        ]
        order = np.argsort(sizes, kind="stable")
        columns = [
            pa.chunked_array(
                [pa.nulls(num_invalid, pa.int64()), pa.array(values[order])]
            )
            for values in placements
        ]
        return pa.table([rows["row"], *columns], names=["row", *PLACEMENT_COLUMNS])

    schema = StructType(
        [
            sharded.schema["row"],
            *(StructField(name, LongType()) for name in PLACEMENT_COLUMNS),
        ]
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", *PLACEMENT_COLUMNS)
    )


def _with_shard_hash(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each ``row`` with its shard hash. The input must be materialised so that task retries get the same hashes."""
    rows = chunks.select(
        F.xxhash64("doc_id", "piece", "length").alias("ticket"),
        F.struct("*").alias("row"),
    )
    hot_keys = workspace.hold(
        rows.groupBy("ticket")
        .count()
        .filter(F.col("count") > SHARDING_GROUP_SIZE)
        .select("ticket")
    )
    if hot_keys.isEmpty():
        return rows
    skewed_rows, other_rows = split_by_bloom_filter(rows, hot_keys)
    return other_rows.unionByName(
        skewed_rows.withColumn("ticket", F.xxhash64(F.monotonically_increasing_id()))
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
