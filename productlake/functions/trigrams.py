"""Character trigrams: every sequence of three consecutive code points in a text, including duplicates.

Exploding to one row per trigram inflates the data about 100x. Counting and scoring therefore operate on whole
Arrow batches, with each trigram encoded as a single integer.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from productlake.functions.batched import apply_to_batches, register_pickle_by_value

CODE_POINT_BITS = 21
CHUNK_CHARS = 250_000
MAX_HELD_COUNTS = 500_000
MAX_DENSE_CELLS = 2_000_000


def trigrams(text: Column | str) -> Column:
    """Return the text's trigrams as an array column."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)


def count_trigrams_per_partition(
    df: DataFrame, label_col: str, text: Column, once_per_text: bool = False
) -> DataFrame:
    """Return partial (label, trigram, occurrences) counts for the caller to sum. Rows with a null label are skipped."""

    def count_trigrams(batches):
        label_to_id = {}
        for batch in batches:
            labels, texts = (
                batch.filter(batch[0].is_valid()) if batch[0].null_count else batch
            ).columns
            label_ids = (
                label_to_id.setdefault(label, len(label_to_id))
                for label in labels.to_pylist()
            )
            for chunk in _chunk_texts(value.as_py() for value in texts):
                yield _count_by_label(
                    np.fromiter(islice(label_ids, len(chunk)), np.int64),
                    *_encode_trigrams(chunk),
                    once_per_text,
                ), label_to_id

    return _aggregate_per_partition(
        df.select(label_col, text), label_col, count_trigrams
    )


def count_trigrams_by_predicted_label(
    df: DataFrame,
    label_col: str,
    text: Column,
    matrix: Broadcast,
    column_labels: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Like ``count_trigrams_per_partition`` with ``once_per_text``, but label each text by its top-scoring column.

    ``column_labels`` holds one label per weight column. Scores within ``tolerance`` of the maximum are ties, and the
    first such column is chosen. Texts with no trigram in the matrix are skipped.
    """
    labels = list(dict.fromkeys(column_labels))
    label_ids = np.array([labels.index(label) for label in column_labels])

    def label_and_count_trigrams(batches):
        for chunk in _chunk_texts(
            value.as_py() for batch in batches for value in batch[0]
        ):
            codes, text_ids = _encode_trigrams(chunk)
            scores, has_match = _sums(codes, text_ids, len(chunk), *matrix.value)
            best_columns = np.argmax(scores >= scores.max(axis=0) - tolerance, axis=0)
            mask = has_match[text_ids]
            yield _count_by_label(
                label_ids[best_columns], codes[mask], text_ids[mask], once_per_text=True
            ), labels

    return _aggregate_per_partition(
        df.select(text), label_col, label_and_count_trigrams
    )


def build_weight_matrix(weights: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Convert a table (a trigram column, then weight columns) to the format that ``summed_weights`` expects."""
    trigram_column, *weight_columns = weights.columns
    return pd.Index(_encode_trigrams(trigram_column.to_pylist())[0]), np.array(
        [column.to_numpy() for column in weight_columns]
    )


def summed_weights(text: Column, matrix: Broadcast) -> Column:
    """Sum each weight column over the text's trigrams. Return null if none of them is in the matrix."""

    def sum_trigram_weights(texts):
        for chunk in _chunk_texts(texts):
            sums, has_match = _sums(*_encode_trigrams(chunk), len(chunk), *matrix.value)
            yield from (
                row if matched else None
                for row, matched in zip(sums.T.tolist(), has_match.tolist())
            )

    return apply_to_batches(sum_trigram_weights, text, ArrayType(DoubleType()))


def _sums(codes, text_ids, num_texts, index, weight_columns):
    """Return each weight column's sum per text, and a mask of the texts that have a trigram in the index."""
    positions = index.get_indexer(codes)
    match_counts, positions = (
        np.bincount(text_ids[positions >= 0], minlength=num_texts),
        positions[positions >= 0],
    )
    sums = np.zeros((len(weight_columns), num_texts))
    has_match = match_counts > 0
    offsets = (np.cumsum(match_counts) - match_counts)[has_match]
    sums[:, has_match] = [
        np.add.reduceat(column.take(positions), offsets) for column in weight_columns
    ]
    return sums, has_match


def _count_by_label(label_ids, codes, text_ids, once_per_text):
    """Return a table of occurrence counts per label and trigram, given the label id of each text."""
    vocab_ids, vocabulary = pd.factorize(codes)
    if once_per_text:
        pairs = np.sort(text_ids << 32 | vocab_ids)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        text_ids = pairs >> 32
        vocab_ids = pairs.astype(np.uint32)
    keys, counts = _count_unique(label_ids[text_ids] * len(vocabulary) + vocab_ids)
    return pa.table(
        {
            "label": keys // len(vocabulary),
            "code": vocabulary[keys % len(vocabulary)],
            "count": counts,
        }
    )


def _count_unique(values):
    """Return the distinct values and their counts, using ``bincount`` to avoid a sort when the values are small."""
    if values.max(initial=0) > MAX_DENSE_CELLS:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    unique_values = np.flatnonzero(counts > 0)
    return unique_values, counts[unique_values]


def _aggregate_per_partition(
    df: DataFrame, label_col: str, count_fn: Callable
) -> DataFrame:
    """Pre-aggregate each partition's counts before decoding the trigrams.

    ``count_fn`` yields each count table with the labels seen so far, in id order. Merged counts are flushed once they
    exceed half of ``MAX_HELD_COUNTS``, which bounds task memory regardless of vocabulary size.
    """

    def decode_counts(counts: pa.Table, labels: Iterable[str]) -> list[pa.RecordBatch]:
        label_names = pa.array(list(labels), pa.string()).take(counts["label"])
        decoded_trigrams = pa.array(
            _decode_trigrams(counts["code"].to_numpy()), pa.string()
        )
        return pa.table(
            {
                label_col: label_names,
                "trigram": decoded_trigrams,
                "occurrences": counts["count"],
            }
        ).to_batches()

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for counts, labels in count_fn(batches):
            buffer.append(counts)
            if (buffered_rows := buffered_rows + len(counts)) > MAX_HELD_COUNTS:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0]) > MAX_HELD_COUNTS:
                    yield from decode_counts(buffer.pop(), labels)
                buffered_rows = sum(map(len, buffer))
        if buffer:
            yield from decode_counts(_merge_counts(buffer), labels)

    return df.mapInArrow(
        register_pickle_by_value(aggregate_counts),
        f"{label_col} string, trigram string, occurrences bigint",
    )


def _merge_counts(count_tables):
    merged = (
        pa.concat_tables(count_tables)
        .group_by(["label", "code"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return merged.select(["label", "code", "count_sum"]).rename_columns(
        ["label", "code", "count"]
    )


def _chunk_texts(texts):
    """Yield the texts in chunks of bounded total length, to limit the size of the arrays built from them."""
    chunk, num_chars = [], 0
    for text in texts:
        chunk.append(text or "")
        num_chars += len(chunk[-1])
        if num_chars >= CHUNK_CHARS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def _encode_trigrams(texts):
    """Return the integer-encoded trigrams of all texts, and the index of the text that each came from."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    codes = (
        code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
    ) << CODE_POINT_BITS | code_points[2:]
    within_text = text_ids[:-2] == text_ids[2:]
    return codes[within_text], text_ids[:-2][within_text]


def _decode_trigrams(codes):
    code_points = codes[:, None] >> np.array([2, 1, 0]) * CODE_POINT_BITS & (
        2**CODE_POINT_BITS - 1
    )
    joined = code_points.astype("<u4").tobytes().decode("utf-32-le")
    return [joined[start : start + 3] for start in range(0, len(joined), 3)]
