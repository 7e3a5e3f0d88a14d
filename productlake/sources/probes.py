"""Key lookups in a large table without a full scan, using bucket pruning and Parquet predicate pushdown.

Files are sorted by the lookup key and split into small row groups, each with a Bloom filter on that key. A small
batch's keys are pushed down as an IN list, so Parquet skips row groups that contain none of them. A large batch's ids
are pushed down as a few ranges. Ids increase over time, so the ranges still skip row groups from most earlier loads.
"""

from collections.abc import Sequence
from functools import cached_property
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PUSHED_KEYS = 10_000
MAX_PUSHED_RANGES = 32
# Ranges are built from at most 2**CELL_COUNT_BITS + 1 cells, which bounds the data collected to the driver.
CELL_COUNT_BITS = 12
ROW_GROUPS_PER_BUCKET = 32
MIN_ROW_GROUP_BYTES = 4_096
# Each pushed key can cause a false positive. At this rate, the longest IN list reads about 10% of unrelated row groups.
BLOOM_FILTER_FPP = 0.1 / MAX_PUSHED_KEYS
# Parquet tries this many filter sizes, each half the previous one, and picks the smallest that fits a row group's keys.
BLOOM_FILTER_CANDIDATES = 10


def key_lookup_write_options(
    key: Sequence[str], bucket_bytes: int
) -> dict[str, object]:
    """Return the Parquet row group and Bloom filter options for writing files sorted by ``key``."""
    return {
        "parquet.block.size": max(
            bucket_bytes // ROW_GROUPS_PER_BUCKET, MIN_ROW_GROUP_BYTES
        ),
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{key[0]}": True,
        f"parquet.bloom.filter.fpp#{key[0]}": BLOOM_FILTER_FPP,
        f"parquet.bloom.filter.candidates.number#{key[0]}": BLOOM_FILTER_CANDIDATES,
    }


def compute_bucket(key: Sequence[str], buckets: int) -> Column:
    """Return each row's bucket number: the hash of ``key`` modulo ``buckets``."""
    return F.pmod(_hash_key(key), F.lit(buckets)).cast("int")


def compute_covering_ranges(
    rows: DataFrame, column: str, max_ranges: int = MAX_PUSHED_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges that cover all ids in ``column``, split at the widest gaps."""
    ids = rows.select(column).dropna()
    min_max_aggs = (F.min(column), F.max(column))
    min_id, max_id = ids.agg(*min_max_aggs).first()
    if min_id is None:
        return []
    cell = F.shiftright(
        column, max((max_id - min_id).bit_length() - CELL_COUNT_BITS, 0)
    )
    cell_bounds = sorted(ids.groupBy(cell).agg(*min_max_aggs).collect())
    gaps = [
        (end, start)
        for (_, _, end), (_, start, _) in pairwise(cell_bounds)
        if start - end > 1
    ]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(
        zip(
            [min_id, *(start for _, start in widest_gaps)],
            [*(end for end, _ in widest_gaps), max_id],
        )
    )


class KeyProbe:
    """Prunes a scan by the ``key`` values in ``rows``. At most ``MAX_PUSHED_KEYS`` of them are kept on the driver."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._key, self._rows = key, rows.select(*key)
        encoded_keys = self._rows.distinct().select(
            _hash_key(key), F.hex(F.col(key[0]).cast("string"))
        )
        values = encoded_keys.take(MAX_PUSHED_KEYS + 1)
        self._values = values if len(values) <= MAX_PUSHED_KEYS else None

    @property
    def is_pushed(self) -> bool:
        """Whether there are few enough keys for ``narrow`` to push them down as an IN list."""
        return self._values is not None

    def buckets(self, buckets: int) -> list[int]:
        """Return the bucket numbers that the keys hash to, given the total bucket count."""
        if self.is_pushed:
            return sorted({key_hash % buckets for key_hash, _ in self._values})
        return self._rows.select(
            F.collect_set(compute_bucket(self._key, buckets))
        ).first()[0]

    def narrow(self, scan: DataFrame) -> DataFrame:
        """Filter the scan by an IN list for few keys, or by ranges for many bigint ids. Null keys match nothing."""
        column, sql_type = self._rows.dtypes[0]
        if not self.is_pushed:
            return scan.filter(self._in_ranges) if sql_type == "bigint" else scan
        literals = [
            f"CAST(string(X'{hex_key}') AS {sql_type})"
            for _, hex_key in self._values
            if hex_key is not None
        ]
        return scan.filter(
            f"{column} IN ({', '.join(literals)})" if literals else "false"
        )

    @cached_property
    def _in_ranges(self) -> str:
        column = self._key[0]
        predicates = (
            f"{column} >= {start}L AND {column} <= {end}L"
            for start, end in compute_covering_ranges(self._rows, column)
        )
        return " OR ".join(predicates) or "false"


def _hash_key(key: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in key))
