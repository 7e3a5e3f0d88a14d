"""Find untagged reviews without a full join of review ids against tag ids.

Ids increase with every load, so in a large store nearly all id ranges are already processed. A scan of both id
columns computes two checksums per range, and each task shuffles only one row per range. A range is complete if its
checksums match, or if an earlier search found nothing pending for the same pair. Only the other ranges are joined.

The saved state describes two sets of ids rather than a point in time, so it cannot go stale. Any edit, late load or
crash that affects the ids changes a checksum, and the range is searched again.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import union_all
from productlake.operators.ordered import find_nth_smallest
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import Table

# There are at most 2 ** RANGE_COUNT_BITS + 1 ranges, which bounds the broadcast size.
RANGE_COUNT_BITS = 14
MIN_WIDTH_BITS = 2

_CHECKSUM_COLUMNS = ("reviews_digest", "tags_digest")
# Ranges with no pending reviews whose checksums still differ, because a review has several tags or a tag is orphaned.
COMPLETED_RANGES = Table(
    "settled_review_ranges",
    dict.fromkeys(_CHECKSUM_COLUMNS, "decimal(38,0)"),
    key=_CHECKSUM_COLUMNS,
)


class Pending(NamedTuple):
    """Materialized pending review ids with their count and bounds. The bounds are ``None`` if there are no ids."""

    ids: DataFrame
    size: int
    lowest: int | None
    highest: int | None

    @classmethod
    def among(cls, reviews: DataFrame, tags: DataFrame, scratch: Scratch) -> "Pending":
        """Find untagged reviews with an anti join over all review and tag ids."""
        ids = scratch.hold(
            reviews.select("review_id").join(
                tags.select("review_id").distinct(), "review_id", "anti"
            )
        )
        return cls(
            ids, *ids.selectExpr("count(*)", "min(review_id)", "max(review_id)").first()
        )

    def first(self, limit: int | None) -> "Pending":
        """Return the lowest ``limit`` ids, or all ids if ``limit`` is ``None``."""
        if limit is None or limit >= self.size:
            return self
        if limit <= 0:
            return Pending(self.ids.limit(0), 0, None, None)
        cutoff_id = find_nth_smallest(
            self.ids, "review_id", limit, self.lowest, self.highest
        )
        return Pending(
            self.ids.filter(F.col("review_id") <= cutoff_id),
            limit,
            self.lowest,
            cutoff_id,
        )


def find_pending_in_changed_ranges(
    store: Store, reviews: DataFrame, tags: DataFrame, load_id: str, scratch: Scratch
) -> Pending:
    """Return the same result as ``Pending.among``, skipping completed ranges and recording newly completed ones."""
    min_id, max_id = reviews.selectExpr(
        "coalesce(min(review_id), 0)", "coalesce(max(review_id), 0)"
    ).first()
    width_bits = max((max_id - min_id).bit_length() - RANGE_COUNT_BITS, MIN_WIDTH_BITS)
    id_range = F.shiftright("review_id", width_bits).alias("id_range")
    id_dfs = [df.select("review_id", id_range) for df in (reviews, tags)]

    mismatched = _compute_range_checksums(*id_dfs).filter(
        "reviews_digest IS NOT NULL AND NOT reviews_digest <=> tags_digest"
    )
    changed = scratch.hold(
        mismatched.join(
            store.read(COMPLETED_RANGES), list(_CHECKSUM_COLUMNS), "left_anti"
        )
    )
    first_range, last_range = changed.selectExpr(
        "min(id_range)", "max(id_range)"
    ).first()
    if first_range is None:
        return Pending(reviews.select("review_id").limit(0), 0, None, None)

    # This predicate is pushed down to the scans, which then skip files from earlier loads.
    in_bounds = F.col("review_id").between(
        first_range << width_bits, ((last_range + 1) << width_bits) - 1
    )
    search_ranges = F.broadcast(changed.select("id_range"))
    pending = Pending.among(
        *(
            df.filter(in_bounds).join(search_ranges, "id_range", "left_semi")
            for df in id_dfs
        ),
        scratch,
    )
    store.append(
        COMPLETED_RANGES,
        changed.join(pending.ids.select(id_range).distinct(), "id_range", "left_anti"),
        load_id,
    )
    return pending


def _compute_range_checksums(*id_dfs: DataFrame) -> DataFrame:
    """Sum each input's id hashes per range. Sums are exact and order-independent, and null if the input has no ids there."""
    hashed = union_all(
        df.selectExpr(
            "id_range", f"CAST(xxhash64(review_id) AS decimal(28,0)) AS {name}"
        )
        for df, name in zip(id_dfs, _CHECKSUM_COLUMNS)
    )
    return hashed.groupBy("id_range").agg(
        *(F.sum(name).alias(name) for name in _CHECKSUM_COLUMNS)
    )
