"""Test the ID-range search for untagged reviews against a plain set difference."""

import pyarrow as pa
import pytest

from productlake.jobs.pending import Pending, find_pending_in_changed_ranges
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from tests.support.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def search(spark, tmp_path, monkeypatch):
    """Yield a function that runs and verifies a search, reusing the same store across calls.

    The function returns the result and the reviews passed to the join, or None if the join was skipped.
    """
    store = Store(spark, tmp_path)
    original_among = Pending.among
    join_inputs = []
    monkeypatch.setattr(
        Pending,
        "among",
        lambda reviews, *args: join_inputs.append(reviews)
        or original_among(reviews, *args),
    )

    def search_and_verify(review_ids, tagged_ids):
        join_inputs.clear()
        tables = (
            pa.table({"review_id": pa.array(ids, pa.int64())})
            for ids in (review_ids, tagged_ids)
        )
        pending = find_pending_in_changed_ranges(
            store, *map(scratch.hold, map(spark.createDataFrame, tables)), "a", scratch
        )
        expected = set(review_ids) - set(tagged_ids)
        assert_rows_equal(pending.ids, zip(expected))
        assert pending[1:] == (
            len(expected),
            min(expected, default=None),
            max(expected, default=None),
        )
        return pending, join_inputs[0] if join_inputs else None

    with Scratch(spark) as scratch:
        yield search_and_verify


def test_fully_tagged_ranges_skip_join_until_their_ids_change(search):
    review_ids = list(range(0, 20_000, 2))
    # Orphaned and duplicate tags make the review and tag digests differ in many ranges.
    tagged_ids = [*review_ids, *range(1, 20_000, 26), *review_ids[::7]]
    assert search(review_ids, tagged_ids)[1].count() > 2_000
    assert search(review_ids, tagged_ids)[1] is None

    pending, join_input = search([*review_ids, *range(20_000, 20_100)], tagged_ids)
    assert (
        join_input.count() == 100
        and "GreaterThanOrEqual(review_id,20000)" in get_physical_plan(join_input)
    )
    assert_rows_equal(pending.first(30).ids, zip(range(20_000, 20_030)))
    assert (
        pending.first(30)[1:] == (30, 20_000, 20_029)
        and pending.first(0).size == 0
        and pending.first(100) is pending
    )

    # A late-arriving review has a low ID, and both tags of review 14 are reassigned to the adjacent review 12.
    reassigned_ids = [12 if review_id == 14 else review_id for review_id in tagged_ids]
    assert search([*review_ids, 4_001], reassigned_ids)[1].count() == 5


def test_handles_extreme_ids_and_skewed_tags(search):
    search([-(2**63), -5, 0, 7, 2**62, 2**63 - 1], [7] * 5_000 + [None, 2**62, 3])
