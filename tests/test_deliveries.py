"""Check the incremental load against a page-by-page reference implementation, and its counts against the tables."""

from collections import Counter

import pyarrow.parquet as pq

from productlake.jobs.counts import load_counts, recompute_load_counts
from productlake.operators.increments import marks
from productlake.plans.loads import scrape_and_enrich
from productlake.sources.feeds import Dataset
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS
from tests.support import one_by_one
from tests.support.compare import assert_rows_equal, contents, collect_rows
from tests.support.made_up import TABLE_NAMES, ShopDataGenerator


def reference_monthly_review_load(data_dir):
    shop = one_by_one.shop(data_dir)
    stored_item_ids, watermarks = set(shop.products), dict(shop.marks)
    pages = (
        page
        for page in shop.pages
        if page.page_kind in ("item", "review") and page.root and page.item_id
    )
    pages_by_month = one_by_one.grouped(
        pages, lambda page: page.fetched_at.date().replace(day=1)
    )
    for month, batch in sorted(pages_by_month.items()):
        stored_item_ids |= {
            page.item_id for page in batch if page.page_kind == "item" and page.complete
        }
        previous_watermarks = dict(watermarks)
        seen_keys = set()
        for page in (
            page
            for page in batch
            if page.page_kind == "review" and page.item_id in stored_item_ids
        ):
            watermark = previous_watermarks.get(page.item_id)
            for review in page.reviews:
                is_new = (
                    review.user_id is not None
                    and review.time
                    and (watermark is None or review.time > watermark)
                )
                if is_new and (page.item_id, review.user_id) not in seen_keys:
                    seen_keys.add((page.item_id, review.user_id))
                    watermarks[page.item_id] = max(
                        review.time, watermarks.get(page.item_id, review.time)
                    )
                    yield month, page.item_id, review.user_id, review.time, watermark


def test_crash_between_load_and_tagging_causes_no_data_loss_or_duplicates(
    spark, build_shop, tmp_path, crash
):
    tables = ShopDataGenerator(1).tables()
    # Add orphaned tags that reference all the IDs that would otherwise be assigned to new reviews.
    tables["review_languages"] += [
        (10**6 + n, 1_000 + n, "Orphaned", 1) for n in range(20_000)
    ]
    data_dir = build_shop(**tables)
    with crash(REVIEW_LANGUAGES):
        scrape_and_enrich(spark, data_dir, str(tmp_path))
    result = scrape_and_enrich(spark, data_dir, str(tmp_path))
    expected = list(reference_monthly_review_load(data_dir))
    assert expected
    assert_rows_equal(result.drop("detected_language"), expected)
    store = Store.working_copy(Dataset(spark, data_dir), tmp_path)
    tags = (
        store.written(REVIEWS)
        .select("review_id")
        .join(store.read(REVIEW_LANGUAGES), "review_id")
    )
    assert tags.filter("load_id IS NOT NULL").count() == tags.count() == len(expected)
    assert_rows_equal(store.marks.read(), collect_rows(marks(store.read(REVIEWS))))
    first_load_id = f"pages-{min(expected)[0]}"
    assert_rows_equal(
        load_counts(store, first_load_id).fillna(""),
        collect_rows(recompute_load_counts(store, first_load_id)),
    )
    snapshot = contents(tmp_path)
    scrape_and_enrich(spark, data_dir, str(tmp_path))
    assert contents(tmp_path) == snapshot


def test_holdout_reviews_are_reloaded_and_tagged_correctly(
    spark, sample_shop, build_shop, tmp_path
):
    tables = {
        name: pq.read_table(f"{sample_shop}/{name}.parquet").to_pylist()
        for name in TABLE_NAMES
    }
    holdout = {
        row["review_id"]: row
        for row in tables["reviews"]
        if row["item_id"][-1] in "137"
    }
    expected_languages = {
        (
            holdout[tag["review_id"]]["item_id"],
            holdout[tag["review_id"]]["user_id"],
        ): tag["detected_language"]
        for tag in tables["review_languages"]
        if tag["review_id"] in holdout and tag["detected_language"]
    }
    for name in ("reviews", "review_languages"):
        tables[name] = [row for row in tables[name] if row["review_id"] not in holdout]
    data_dir = build_shop(**tables)
    result = scrape_and_enrich(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result.drop("detected_language"), reference_monthly_review_load(data_dir)
    )
    matches = Counter(
        row[-1] == expected_languages[row[1:3]]
        for row in collect_rows(result)
        if row[1:3] in expected_languages
    )
    assert matches[True] >= 0.9 * matches.total() > 0
    store = Store.working_copy(Dataset(spark, data_dir), tmp_path)
    observed_counts = load_counts(store, "pages-2024-08-01").fillna("")
    assert_rows_equal(
        observed_counts, collect_rows(recompute_load_counts(store, "pages-2024-08-01"))
    )
    assert {"quarantined_pages", "prices", "review_languages"} <= {
        row[0] for row in collect_rows(observed_counts)
    }
