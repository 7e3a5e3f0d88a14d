"""Tests that persisted watermarks match those recomputed from the stored reviews, using synthetic data."""

from datetime import datetime

import pytest

from productlake.jobs import upkeep
from productlake.jobs.load import Load
from productlake.operators.increments import marks
from productlake.sources.feeds import SCRAPED_REVIEW_COLUMNS, read_stream
from productlake.sources.marks import PRODUCT_WATERMARKS
from productlake.sources.store import Store
from productlake.sources.tables import REVIEWS
from productlake.streaming.reviews import start_new_reviews
from tests.support.compare import assert_rows_equal, collect_rows


def reviews(spark, *rows):
    """Build a reviews DataFrame from (review_id, item number, day in May 2024) tuples."""
    values = ", ".join(
        f"({review_id}L, 'pp_{item_no}', {day or 'int(NULL)'})"
        for review_id, item_no, day in rows
    )
    timestamp_expr = "make_timestamp_ntz(2024, 5, day, 0, 0, 0) AS post_timestamp"
    return spark.sql(
        f"SELECT review_id, item_id, {timestamp_expr} FROM VALUES {values} AS t(review_id, item_id, day)"
    )


def assert_watermarks_match_reviews(store, *load_ids):
    assert_rows_equal(
        store.marks.read().dropna(), collect_rows(marks(store.read(REVIEWS)).dropna())
    )
    for load_id in load_ids:
        expected_df = marks(store.apart_from(REVIEWS, load_id)).dropna()
        assert_rows_equal(
            store.marks.read(apart_from=load_id).dropna(), collect_rows(expected_df)
        )


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.insert(
        REVIEWS, reviews(spark, (1, 1, 5), (2, 1, 9), (3, 2, 4), (4, 3, None)), "a"
    )
    store.marks.settle()
    return store


def test_watermarks_update_incrementally_on_insert_update_and_delete(spark, store):
    initial_folder = store.folder(PRODUCT_WATERMARKS)
    store.insert(REVIEWS, reviews(spark, (5, 1, 12), (6, 4, 1)), "b")
    store.replace(REVIEWS, reviews(spark, (5, 1, 2)).selectExpr("*", "'b' AS load_id"))
    store.remove(REVIEWS, reviews(spark, (3, 2, 4)))
    store.insert(REVIEWS, reviews(spark, (7, 1, 10)), "c")
    store.insert(REVIEWS, reviews(spark, (8, 1, 3)), "c")
    assert_watermarks_match_reviews(store, "b", "c")
    assert store.folder(PRODUCT_WATERMARKS) == initial_folder
    watermarks_df = Load(store, "c").marks(reviews(spark, (0, 1, 1)))
    assert ("pp_1", datetime(2024, 5, 9)) in collect_rows(watermarks_df)
    assert all("/product_marks" in path for path in watermarks_df.inputFiles())
    upkeep.compact_tables(store, [PRODUCT_WATERMARKS])
    assert_watermarks_match_reviews(store, "a", "c")
    assert store.read(PRODUCT_WATERMARKS).filter("item_id = 'pp_1'").count() == 2


def test_watermarks_stay_consistent_after_crash_during_insert_or_update(
    spark, store, crash
):
    with crash(PRODUCT_WATERMARKS):
        store.insert(
            REVIEWS, reviews(spark, *((10 + n, n, 20) for n in range(12))), "b"
        )
    store.insert(REVIEWS, reviews(spark, (30, 1, 21)), "c")
    assert_watermarks_match_reviews(Store(spark, store.root), "b")
    with crash(PRODUCT_WATERMARKS):
        store.replace(REVIEWS, reviews(spark, *((10 + n, n, 1) for n in range(12))))
    assert_watermarks_match_reviews(Store(spark, store.root), "c")


def test_restarted_stream_does_not_duplicate_reviews_loaded_while_stopped(
    spark, store, tmp_path, crash
):
    input_dir = str(tmp_path / "inbox")

    def write_batch(*rows):
        columns = (
            "review_id AS record_id",
            "review_id AS user_id",
            "TIMESTAMP_NTZ '2024-06-01' AS scraped_at",
        )
        reviews(spark, *rows).selectExpr(
            *columns, "item_id", "post_timestamp"
        ).write.parquet(input_dir, mode="append")

    def run_stream():
        start_new_reviews(
            read_stream(spark, input_dir, SCRAPED_REVIEW_COLUMNS), store
        ).awaitTermination()

    write_batch((2, 1, 9), (10, 1, 10))
    run_stream()
    store.insert(
        REVIEWS,
        reviews(spark, (-1, 1, 15)).selectExpr("*", "15L AS user_id"),
        "between",
    )
    write_batch(*((day, 1, day) for day in range(15, 25)))
    with crash(REVIEWS):
        run_stream()
    run_stream()
    assert_rows_equal(
        store.read(REVIEWS).select("user_id").dropna(),
        [(day,) for day in (10, *range(15, 25))],
    )
    assert_watermarks_match_reviews(store)
