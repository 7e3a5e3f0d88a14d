"""Tests for streaming review edits with late records, duplicates and crash recovery. All reviews are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from productlake.cli import main
from productlake.sources.feeds import Dataset
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS
from productlake.streaming.reviews import VALUE_VERSIONS
from tests.support.compare import assert_rows_equal


def day(day_of_month):
    return datetime(2024, 7, day_of_month)


def test_late_record_fills_gaps_without_overwriting_newer_values(
    spark, build_shop, sample_shop, tmp_path, crash, monkeypatch
):
    base_review = dict(
        item_id="pp_1", review_title="Fine", review_text="good", review_rating=4
    )
    data_dir = build_shop(
        reviews=[
            dict(base_review, review_id=n, user_id=n, post_timestamp=day(n))
            for n in (1, 2, 3)
        ],
        review_languages=[(n, n, "English", 90) for n in (1, 2, 3)],
    )
    dataset = Dataset(spark, data_dir)
    store = Store(spark, tmp_path / "store")
    input_dir = tmp_path / "inbox"
    store.insert(REVIEWS, dataset.reviews, "import")
    store.insert(REVIEW_LANGUAGES, dataset.review_languages, "import")
    store.marks.settle()
    input_dir.mkdir()

    def make_edit(user_id, scraped_day, **values):
        return dict(
            values,
            record_id=100 * scraped_day + user_id,
            scraped_at=day(scraped_day),
            item_id="pp_1",
            user_id=user_id,
        )

    def run_stream(*records):
        if records:
            table = pa.Table.from_pylist(
                list(records), pq.read_schema(f"{sample_shop}/scraped_reviews.parquet")
            )
            pq.write_table(
                table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        main(["stream-edits", "--store", store.root, "--edits", str(input_dir)])

    late_edit = make_edit(
        1, 10, review_text="older", review_title="Late title", review_rating="2"
    )
    run_stream(
        make_edit(1, 20, review_text="newest", review_rating="9"),
        make_edit(2, 20, review_text="good"),
    )
    run_stream(
        late_edit,
        make_edit(2, 10, review_text="older"),
        make_edit(9, 10, review_text="not stored"),
    )
    run_stream(make_edit(3, 15, post_timestamp=day(1)))
    monkeypatch.setattr("productlake.sources.store.LARGE_TABLE_BYTES", -1)
    with crash(VALUE_VERSIONS):
        run_stream(
            late_edit,
            late_edit,
            make_edit(1, 5, review_title="Oldest"),
            make_edit(2, 25, review_rating="5"),
        )
    run_stream()
    assert store.folder(VALUE_VERSIONS).generation > 1
    assert_rows_equal(
        store.read(REVIEWS).select(
            "review_id",
            "review_title",
            "review_text",
            "review_rating",
            "post_timestamp",
        ),
        [
            (1, "Late title", "newest", 2, day(1)),
            (2, "Fine", "good", 5, day(2)),
            (3, "Fine", "good", 4, day(1)),
        ],
    )
    assert_rows_equal(store.read(REVIEW_LANGUAGES).select("review_id"), [(2,), (3,)])
    assert_rows_equal(store.marks.read(), [("pp_1", day(2))])
