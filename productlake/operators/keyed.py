"""Skew-tolerant helpers for deduplicating, joining and numbering rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BUCKETS = 16_384
BLOOM_FILTER_WORDS = 2**22


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by(key: str, **dfs: DataFrame) -> DataFrame:
    """Count rows per ``key`` value found in any of the DataFrames, with one count column per DataFrame."""
    rows = union_all(
        df.selectExpr(key, f"'{name}' AS _part") for name, df in dfs.items()
    )
    return rows.groupBy(key).agg(
        *(F.expr(f"count_if(_part = '{name}') AS {name}") for name in dfs)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Each task shuffles at most one row per key."""
    return _pick_per_key("min_by", rows, keys, order_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Each task shuffles at most one row per key."""
    return _pick_per_key("max_by", rows, keys, order_by)


def _pick_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS _picked"
    )
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, which may be arbitrarily skewed on the join keys.

    Spark broadcasts ``lookup_df`` if it measures it as small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partition across tasks, but only when both inputs come directly from the join's own
    shuffle and no downstream step relies on that partitioning. Adding a hash of the keys to the join keys
    ensures both: an aggregation on the keys before or after the join can no longer reuse its shuffle.
    """
    hash_expr = (
        f"xxhash64({', '.join(f'CAST({key} AS string)' for key in keys)}) AS _route"
    )
    return (
        rows.selectExpr("*", hash_expr)
        .join(lookup_df.selectExpr("*", hash_expr), ["_route", *keys], how)
        .drop("_route")
    )


def with_exists_flag(
    rows: DataFrame, column: str, lookup_df: DataFrame, lookup_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` has a match in the unique ``lookup_key`` of ``lookup_df``."""
    joined = lookup_join(
        rows,
        lookup_df.selectExpr(f"{lookup_key} AS {column}", "true AS _found"),
        [column],
    )
    return joined.selectExpr(*rows.columns, f"_found IS NOT NULL AS {flag_col}")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into possible matches and definite non-matches for ``keys``, without shuffling the rows.

    Each key sets two bits in one of ``BLOOM_FILTER_WORDS`` 64-bit words. Only those words are broadcast, regardless of
    the number of keys. The false positive rate is about 1% at 10 million keys and 28% at 100 million.
    """
    hashed_rows, bloom_filter = _build_bloom_filter(rows, keys)
    joined = hashed_rows.join(bloom_filter, "_word", "left")
    may_match = F.expr("(_set & _bits) <=> _bits")
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def likely_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the same possible matches as ``split_by_bloom_filter``, using a semi join.

    Catalyst does not push a downstream anti join, and its shuffle, below a semi join.
    """
    hashed_rows, bloom_filter = _build_bloom_filter(rows, keys)
    may_match = F.expr("_word = _sieve_word AND (_set & _bits) = _bits")
    return hashed_rows.join(
        bloom_filter.withColumnRenamed("_word", "_sieve_word"), may_match, "left_semi"
    ).select(*rows.columns)


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their word index (``_word``) and bitmask (``_bits``), and the (``_word``, ``_set``) filter."""
    hash_expr = (
        f"xxhash64({', '.join(f'CAST({key} AS string)' for key in keys.columns)})"
    )
    word_expr = f"pmod(shiftright({hash_expr}, 12), {BLOOM_FILTER_WORDS}) AS _word"
    bitmask_expr = f"shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)) AS _bits"
    bloom_filter = (
        keys.selectExpr(word_expr, bitmask_expr)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS _set"))
    )
    return rows.selectExpr("*", word_expr, bitmask_expr), F.broadcast(bloom_filter)


def with_surrogate_key(
    rows: DataFrame,
    id_col: str,
    natural_key: Sequence[str],
    start_after: Column,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Add unique ids greater than ``start_after`` without a single-partition sort.

    Rows are bucketed by a hash of their unique ``natural_key`` and numbered within each bucket, and the
    buckets' sequences are interleaved. The same rows get the same ids regardless of partitioning and, unlike
    64-bit hashes over billions of rows, the ids cannot collide.

    Rows with equal ``bucket_by`` values share a bucket, so their ids follow natural key order. Keep such groups small.
    """
    order_cols = ", ".join(natural_key)
    offset_expr = f"(row_number() OVER (PARTITION BY _lane ORDER BY {order_cols}) - 1L) * {ID_BUCKETS} + _lane + 1"
    bucketed = rows.selectExpr(
        "*",
        f"pmod(xxhash64({', '.join(bucket_by or natural_key)}), {ID_BUCKETS}) AS _lane",
    )
    return (
        bucketed.withColumn(id_col, F.expr(offset_expr))
        .withColumn(id_col, start_after + F.col(id_col))
        .drop("_lane")
    )
