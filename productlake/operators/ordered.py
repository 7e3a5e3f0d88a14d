"""Skew-tolerant, order-dependent operations on groups of any size.

A window partitioned by product sends all of a product's rows to one task. To avoid that, oversized
groups are range-partitioned into consecutive slices. Window aggregates are computed per slice and then
merged with the totals of the preceding and following slices, so results do not depend on the split points.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from productlake.functions.periods import MICROSECOND_TIMESTAMP_OPTIONS
from productlake.session import task_rows
from productlake.sources.files import materialize

MAX_SPLIT_POINTS = 8_192
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20
HISTOGRAM_BITS = 16

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class RunningAggregate(NamedTuple):
    """SQL templates that define a running aggregate of the SQL expression ``value``.

    ``total`` aggregates a slice, ``before`` and ``after`` aggregate the preceding and following rows, and ``merge``
    combines two partial results. No window frame starts at the current row, since those take quadratic time in Spark.
    """

    value: str
    total: str
    before: str
    after: str
    merge: str


def running_sum(value: str = "1") -> RunningAggregate:
    """Return a running sum of the integer expression ``value`` (a row count by default). An empty frame sums to 0."""
    before = "coalesce(sum({value}) OVER ({forward} " + _PRECEDING_FRAME + "), 0)"
    after = (
        "sum({value}) OVER ({forward} "
        + _UNBOUNDED_FRAME
        + ") - sum({value}) OVER ({forward} "
        + _CUMULATIVE_FRAME
        + ")"
    )
    return RunningAggregate(
        value, "sum({value})", before, after, "{} + coalesce({}, 0)"
    )


def running_min(value: str) -> RunningAggregate:
    """Return a running minimum of ``value``."""
    return _running_extremum(value, "min({value})", "least({}, {})")


def running_max(value: str) -> RunningAggregate:
    """Return a running maximum of ``value``."""
    return _running_extremum(value, "max({value})", "greatest({}, {})")


def _running_extremum(value: str, total: str, merge: str) -> RunningAggregate:
    return RunningAggregate(
        value,
        total,
        f"{total} OVER ({{forward}} {_PRECEDING_FRAME})",
        f"{total} OVER ({{backward}} {_PRECEDING_FRAME})",
        merge,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row as a struct (lag), for use in ``before``. ``columns`` must start with a unique sort key."""
    return running_max(f"struct({', '.join(columns)})")._replace(
        before="lag({value}) OVER ({forward})"
    )


def next_row(*columns: str) -> RunningAggregate:
    """Return the next row as a struct (lead), for use in ``after``. ``columns`` must start with a unique sort key."""
    return running_min(f"struct({', '.join(columns)})")._replace(
        after="lead({value}) OVER ({forward})"
    )


Aggregates = Mapping[str, RunningAggregate]


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted within each group by ``order``, ascending with nulls first.

    ``reference_df`` is counted and, if large, sampled to find the groups that need splitting. It can be any
    cheap DataFrame whose key and order columns are distributed like the rows to be processed. The sample only
    determines the split points; every row is aggregated.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._cuts = self._plan_cuts(reference_df.select(*self.keys, *self.order))

    def running(
        self,
        rows: DataFrame,
        before: Aggregates | None = None,
        after: Aggregates | None = None,
    ) -> DataFrame:
        """Add aggregates over the rows ``before`` and ``after`` each row in its group, excluding the current row."""
        before, after = before or {}, after or {}
        if self._cuts is None:
            return _apply_window_aggregates(rows, self.keys, self.order, before, after)

        all_aggs = {**before, **after}
        slice_keys = [*self.keys, "_slice"]
        in_split_group, slice_number = self._cuts
        sliced = rows.withColumn(
            "_slice", F.when(in_split_group, slice_number).otherwise(-1)
        )
        within_slice = _apply_window_aggregates(
            sliced, slice_keys, self.order, before, after
        )
        slice_totals = (
            rows.filter(in_split_group)
            .groupBy(*self.keys, slice_number.alias("_slice"))
            .agg(
                *(
                    F.expr(f"{agg.total.format(value=agg.value)} AS {name}")
                    for name, agg in all_aggs.items()
                )
            )
        )
        cross_slice = _apply_window_aggregates(
            slice_totals,
            self.keys,
            ["_slice"],
            _cross_slice_aggregates(before),
            _cross_slice_aggregates(after),
        )
        cross_slice = cross_slice.selectExpr(
            *(f"{key} AS _at_{key}" for key in slice_keys),
            *_cross_slice_aggregates(all_aggs),
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _at_{key}" for key in slice_keys)
        )
        # Safe to broadcast: one row per slice of a split group, so at most 2 * MAX_SPLIT_POINTS rows at any data size.
        return within_slice.join(
            F.broadcast(cross_slice), join_condition, "left"
        ).selectExpr(
            *rows.columns,
            *(
                f"{agg.merge.format(name, f'_outside_{name}')} AS {name}"
                for name, agg in all_aggs.items()
            ),
        )

    def lists(self, rows: DataFrame, **list_exprs: str) -> DataFrame:
        """Return one row per group, using SQL aggregates that each collect its rows into a list in the group's order.

        Large groups are collected and sorted per slice, so the final task only concatenates presorted lists.
        The lists must still fit in a single row; ``paged`` has no such limit.
        """
        aggregates = [F.expr(expr).alias(name) for name, expr in list_exprs.items()]
        if self._cuts is None:
            return rows.groupBy(*self.keys).agg(*aggregates)
        in_split_group, slice_number = self._cuts
        slice_lists = (
            rows.filter(in_split_group)
            .groupBy(*self.keys, slice_number.alias("_slice"))
            .agg(*aggregates)
        )
        concat_exprs = [
            F.expr(f"flatten(sort_array(collect_list(struct(_slice, {n}))).{n}) AS {n}")
            for n in list_exprs
        ]
        unsplit_lists = (
            rows.filter(~in_split_group).groupBy(*self.keys).agg(*aggregates)
        )
        return unsplit_lists.unionByName(
            slice_lists.groupBy(*self.keys).agg(*concat_exprs)
        )

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if any group is split, since ``running`` then reads its input twice."""
        return rows if self._cuts is None else materialize(rows)

    def paged(self, rows: DataFrame, page_size: int) -> DataFrame:
        """Add a zero-based ``page_no`` that paginates each group, in order, into pages of ``page_size`` rows."""
        numbered = self.running(rows, before={"_earlier": running_sum()})
        return numbered.selectExpr(
            *rows.columns, f"_earlier DIV {page_size} AS page_no"
        )

    def _plan_cuts(self, sort_keys_df: DataFrame) -> tuple[Column, Column] | None:
        """Return columns for whether a row's group is split and for its slice number, or ``None`` if none is split."""
        spark = sort_keys_df.sparkSession
        row_count = sort_keys_df.count()
        max_task_rows = task_rows(spark)
        if row_count <= max_task_rows:
            return None
        num_tasks = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            row_count / max_task_rows,
        )
        num_slices = min(MAX_SPLIT_POINTS, SLICES_PER_TASK * num_tasks)
        sort_key = F.struct(*sort_keys_df.columns)
        group_hash = F.xxhash64(*self.keys)
        num_split_points, split_points_json, split_group_hashes = (
            sort_keys_df.sample(
                min(1.0, SAMPLES_PER_SLICE * num_slices / row_count), seed=0
            )
            .withColumn(
                "_rank",
                F.row_number().over(
                    Window.partitionBy(*self.keys).orderBy(*self.order)
                ),
            )
            .filter(f"_rank % {SAMPLES_PER_SLICE} = 0")
            .limit(MAX_SPLIT_POINTS)
            .agg(
                F.count("*"),
                F.to_json(F.collect_list(sort_key), MICROSECOND_TIMESTAMP_OPTIONS),
                F.collect_set(group_hash),
            )
            .first()
        )
        if not num_split_points:
            return None
        # Catalyst constant-folds the split points into one array, which is binary-searched for each row.
        split_points = F.sort_array(
            F.from_json(F.lit(split_points_json), ArrayType(sort_keys_df.schema))
        )
        slice_number = F.aggregate(
            F.lit([2**bit for bit in reversed(range(num_split_points.bit_length()))]),
            F.lit(0),
            lambda acc, step: F.when(
                F.get(split_points, acc + step - 1) <= sort_key, acc + step
            ).otherwise(acc),
        )
        return group_hash.isin(split_group_hashes), slice_number


def _cross_slice_aggregates(aggregates: Aggregates) -> Aggregates:
    return {
        f"_outside_{name}": agg._replace(value=name) for name, agg in aggregates.items()
    }


def _apply_window_aggregates(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    before: Aggregates,
    after: Aggregates,
) -> DataFrame:
    window_specs = {
        name: f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{column} {direction}' for column in order)}"
        for name, direction in (("forward", "ASC"), ("backward", "DESC"))
    }
    return rows.selectExpr(
        "*",
        *(
            f"{agg.before.format(value=agg.value, **window_specs)} AS {name}"
            for name, agg in before.items()
        ),
        *(
            f"{agg.after.format(value=agg.value, **window_specs)} AS {name}"
            for name, agg in after.items()
        ),
    )


def compute_lower_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``keys`` and the exact median of ``value_col`` per group, using the lower median for even row counts."""
    value_counts = rows.groupBy(*keys, value_col).count()
    ranked = OrderedGroups(rows, keys, [value_col]).running(
        value_counts,
        before={"lower": running_sum("count")},
        after={"higher": running_sum("count")},
    )
    return ranked.filter(
        "(lower + count + higher - 1) DIV 2 BETWEEN lower AND lower + count - 1"
    ).select(*keys, value_col)


def find_nth_smallest(
    rows: DataFrame, column: str, rank: int, low: int, high: int
) -> int | None:
    """Return the ``rank``-th smallest value (1-based) of an integer column, or the maximum if there are fewer rows.

    ``orderBy().limit(rank)`` would collect all smaller rows in one task. Instead, histograms with a fixed number
    of buckets narrow down the range from ``low`` to ``high`` in at most four passes.
    """
    while True:
        shift = max((high - low).bit_length() - HISTOGRAM_BITS, 0)
        histogram = (
            rows.filter(F.col(column).between(low, high))
            .groupBy(F.shiftright(column, shift).alias("bucket"))
            .count()
        )
        buckets, counts = histogram.toArrow().sort_by("bucket").to_pydict().values()
        if not buckets:
            return None
        index = min(bisect_left(list(accumulate(counts)), rank), len(buckets) - 1)
        if shift == 0:
            return buckets[index]
        rank -= sum(counts[:index])
        low = buckets[index] << shift
        high = ((buckets[index] + 1) << shift) - 1
