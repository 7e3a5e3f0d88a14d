"""Tests for merging two stores with colliding IDs, using synthetic rows."""

from datetime import datetime

import pytest

from productlake.cli import main
from productlake.jobs.merge import ID_MAPS, StoreMerge
from productlake.operators.reviews import first_tags
from productlake.sources.feeds import Dataset
from productlake.sources.store import Store
from productlake.sources.tables import PRICES, PRODUCTS, REVIEW_LANGUAGES, REVIEWS
from tests.support.compare import assert_rows_equal, contents, collect_rows

JULY = datetime(2024, 7, 1)


def review(review_id, user_id, text):
    return dict(review_id=review_id, item_id="pp_1", user_id=user_id, review_text=text)


@pytest.fixture(scope="module")
def ours(spark, build_shop):
    dataset_dir = build_shop(
        products=[dict(item_id="pp_1", item_name="ours")],
        prices=[
            (n, "pp_1", 5.0, "USD", timestamp, 9)
            for n, timestamp in enumerate([JULY, JULY, None], 1)
        ],
        reviews=[
            review(1, 7, "tagged"),
            review(2, 7, "its copy"),
            review(3, 8, "untagged"),
            review(4, 0, "no id"),
        ],
        review_languages=[(1, 1, "English", 90)],
    )
    return Dataset(spark, dataset_dir)


@pytest.fixture(scope="module")
def theirs(spark, build_shop):
    dataset_dir = build_shop(
        products=[
            dict(item_id=item_id, item_name="theirs") for item_id in ("pp_1", "pp_2")
        ],
        prices=[
            (1, "pp_1", 5.0, "USD", None, 0),
            (2, "pp_1", 5.0, "USD", JULY, 1),
            (3, "pp_2", 5.0, "USD", JULY, 2),
        ],
        reviews=[
            review(n, user_id, f"theirs {n}")
            for n, user_id in enumerate([8, 8, 7, 0, 9, 9], 1)
        ],
        review_languages=[
            (n, review_id, f"tag {n}", 50)
            for n, review_id in enumerate([1, 2, 3, 5, 5, 5, 5, 99], 1)
        ],
    )
    return Dataset(spark, dataset_dir)


def test_merge_retried_after_two_crashes_matches_uninterrupted_merge(
    spark, ours, theirs, tmp_path, crash
):
    source = Store.working_copy(theirs, tmp_path / "source")
    baseline_merge, retried_merge = (
        StoreMerge(source, Store.working_copy(ours, tmp_path / name), "b")
        for name in ("calm", "stopped")
    )
    baseline_merge.run()
    for table in (ID_MAPS[REVIEWS], REVIEW_LANGUAGES):
        with crash(table):
            retried_merge.run()
    retried_merge.run()
    assert_rows_equal(retried_merge.report(), collect_rows(baseline_merge.report()))
    new_ids_as_zero = "IF(merged_id > 4, 0, merged_id)"
    assert_rows_equal(
        retried_merge.report().selectExpr(
            "table_name", "source_id", "matched_id", new_ids_as_zero, "tag_count"
        ),
        [
            *(
                ("prices", 1, None, 0, None),
                ("prices", 2, 1, 1, None),
                ("prices", 3, None, 0, None),
            ),
            *(
                ("reviews", 1, 3, 3, 2),
                ("reviews", 2, 3, 3, 2),
                ("reviews", 3, 1, 1, 1),
            ),
            *(
                ("reviews", 4, None, 0, 0),
                ("reviews", 5, None, 0, 4),
                ("reviews", 6, None, 0, 0),
            ),
        ],
    )
    target = retried_merge.target
    assert_rows_equal(
        target.read(PRODUCTS).select("item_id", "item_name"),
        [("pp_1", "ours"), ("pp_2", "theirs")],
    )
    assert [
        target.read(table).count() for table in (PRICES, REVIEWS, REVIEW_LANGUAGES)
    ] == [5, 7, 7]
    tagged_reviews_df = target.read(REVIEWS).join(
        first_tags(target.read(REVIEW_LANGUAGES)), "review_id"
    )
    assert_rows_equal(
        tagged_reviews_df.select("review_text", "detected_language"),
        [("tagged", "English"), ("untagged", "tag 1"), ("theirs 5", "tag 4")],
    )
    assert not (tmp_path / "source").exists()


def test_repeated_merge_copies_only_new_source_rows(spark, theirs, tmp_path):
    source = Store(spark, tmp_path / "source")
    target = Store(spark, tmp_path / "target")
    argv = (
        f"merge-store --source {source.root} --store {target.root} --load-id b".split()
    )
    source.insert(REVIEWS, theirs.reviews.filter("review_id < 6"), "a")
    main(argv)
    first_merge_rows = collect_rows(target.read(REVIEWS))
    source.insert(REVIEWS, theirs.reviews, "b")
    source_snapshot = contents(tmp_path / "source")
    main(argv)
    assert (
        set(first_merge_rows) < set(collect_rows(target.read(REVIEWS)))
        and target.read(REVIEWS).count() == 6
    )
    assert contents(tmp_path / "source") == source_snapshot
