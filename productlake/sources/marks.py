"""Per-product watermarks (latest review timestamps), stored separately so loads need not aggregate the reviews."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join, union_all
from productlake.session import run_in_parallel
from productlake.sources import files
from productlake.sources.tables import REVIEWS, Table

if TYPE_CHECKING:
    from productlake.sources.store import Store

# The latest review timestamp per product and load. Every change to the reviews increments the version.
# An amendment can lower a watermark, so it writes all of the product's watermarks again with ``since`` set to its
# version, which invalidates the rows from earlier versions.
PRODUCT_WATERMARKS = Table(
    "product_marks",
    dict(
        item_id="string",
        review_load="string",
        mark="timestamp_ntz",
        version="bigint",
        since="bigint",
    ),
    key=("item_id", "review_load", "version"),
    bucket_by=("item_id",),
)

# Estimate used for the watermark table's initial bucket count; later compactions use its actual size.
REVIEW_TO_WATERMARK_SIZE_RATIO = 50

SETTLED, CHANGING = "settled", "changing"


def condensed(rows: DataFrame) -> DataFrame:
    """Keep the two highest per-load watermarks for each product. Two are needed because a load excludes its own."""
    grouped = _get_current_watermarks(rows).groupBy("item_id", "review_load")
    max_per_load = grouped.agg(
        *(F.max(name).alias(name) for name in ("mark", "version", "since"))
    )
    rank_expr = "row_number() OVER (PARTITION BY item_id ORDER BY mark DESC, review_load) AS place"
    return max_per_load.selectExpr("*", rank_expr).filter("place <= 2").drop("place")


class WatermarkTracker:
    """Maintain the watermarks of a store, which reports every change to its reviews to this tracker.

    Watermarks are computed when a load first requests them and updated incrementally afterwards. While the reviews
    are being modified, the state marker is ``CHANGING``. If a job stops at that point, the next load finds the marker
    and recomputes the watermarks.
    """

    def __init__(self, store: "Store"):
        self._store = store
        self._notes = store.path("_marks")

    def read(
        self, items: DataFrame | None = None, apart_from: str | None = None
    ) -> DataFrame:
        """Return (item_id, mark) for at least ``items``, excluding reviews stored by the load ``apart_from``."""
        self.settle()
        watermarks = _get_current_watermarks(
            self._store.read(
                PRODUCT_WATERMARKS, None if items is None else items.select("item_id")
            )
        )
        if apart_from is not None:
            watermarks = watermarks.filter(
                ~F.equal_null("review_load", F.lit(apart_from))
            )
        return watermarks.groupBy("item_id").agg(F.max("mark").alias("mark"))

    def are_kept(self) -> bool:
        """Return whether the watermarks have been initialized, which happens when a load first requests them."""
        return bool(files.list_folder(self._store.spark, self._notes))

    def settle(self) -> None:
        """Recompute the watermarks from all reviews unless they are known to be up to date."""
        if self._settled_version() is None:
            store = self._store
            watermarks = condensed(
                _compute_watermarks_per_load(store.read(REVIEWS), version=0, since=0)
            )
            store.rewrite(
                PRODUCT_WATERMARKS,
                watermarks,
                store.size(REVIEWS) // REVIEW_TO_WATERMARK_SIZE_RATIO,
            )
            files.make_folder(store.spark, f"{self._notes}/{CHANGING}")
            self._note(CHANGING, f"{SETTLED}-0")

    def follow_append(
        self, reviews: DataFrame, load_id: str, write_fn: Callable[[], None]
    ) -> None:
        """Call ``write_fn`` to append the reviews, and advance the watermarks concurrently."""
        with self._changing() as version:
            if version is None:
                write_fn()
            else:
                new_watermarks = _compute_watermarks_per_load(reviews, version, since=0)
                run_in_parallel(
                    self._store.spark,
                    write_fn,
                    lambda: self._store.append(
                        PRODUCT_WATERMARKS, new_watermarks, load_id
                    ),
                )

    def follow_amendment(
        self, reviews: DataFrame, write_fn: Callable[[], None]
    ) -> None:
        """Call ``write_fn`` to update or delete the reviews, then recompute the affected products' watermarks."""
        with self._changing() as version:
            write_fn()
            if version is not None:
                items = reviews.select("item_id").distinct()
                remaining_reviews = lookup_join(
                    self._store.read(REVIEWS, items), items, ["item_id"], "left_semi"
                )
                self._store.append(
                    PRODUCT_WATERMARKS,
                    _compute_watermarks_per_load(
                        union_all([remaining_reviews, items]), version, version
                    ),
                    "amendment",
                )

    @contextmanager
    def _changing(self) -> Iterator[int | None]:
        """Flag a change as in progress and yield its version, or ``None`` if a full recompute is needed anyway."""
        if (version := self._settled_version()) is None:
            yield None
        else:
            self._note(f"{SETTLED}-{version}", CHANGING)
            yield version + 1
            self._note(CHANGING, f"{SETTLED}-{version + 1}")

    def _settled_version(self) -> int | None:
        (state,) = files.list_folder(self._store.spark, self._notes) or [CHANGING]
        return None if state == CHANGING else int(state.removeprefix(f"{SETTLED}-"))

    def _note(self, old_state: str, new_state: str) -> None:
        files.move(
            self._store.spark,
            f"{self._notes}/{old_state}",
            f"{self._notes}/{new_state}",
        )


def _compute_watermarks_per_load(
    reviews: DataFrame, version: int, since: int
) -> DataFrame:
    watermarks = reviews.groupBy("item_id", F.expr("load_id AS review_load")).agg(
        F.expr("max(post_timestamp) AS mark")
    )
    return watermarks.selectExpr("*", f"{version}L AS version", f"{since}L AS since")


def _get_current_watermarks(rows: DataFrame) -> DataFrame:
    """Drop watermarks invalidated by a later amendment.

    A product has at most one row per load, so its window partition stays small regardless of its review count.
    """
    return rows.withColumn(
        "since", F.expr("max(since) OVER (PARTITION BY item_id)")
    ).filter("version >= since")
