"""Tests for the data that batch jobs write to the store, including crash recovery and idempotent reruns."""

import json
from collections import Counter
from datetime import datetime

import pytest

from productlake.jobs import enrich, upkeep
from productlake.jobs import pages as page_jobs
from productlake.jobs.load import COMPLETED_MONTHS, Load, backfill_by_month
from productlake.operators.increments import (
    KeyCollisionError,
    marks,
    assign_stable_keys,
)
from productlake.plans import all_queries, load_duckdb_sql, loads
from productlake.session import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from productlake.sources import tables
from productlake.sources.feeds import Dataset
from productlake.sources.marks import PRODUCT_WATERMARKS
from productlake.sources.store import Store
from tests.support import one_by_one
from tests.support.compare import (
    assert_rows_equal,
    contents,
    collect_rows,
    run_duckdb,
    settings,
    started_together,
)

QUERIES = all_queries()
WRITING_QUERIES = """
    append_prices append_reviews build_language_profiles create_and_import_store dedupe_stored_reviews
    enrich_from_replies enrich_review_languages evaluate_language_detector fetch_frontier ingest_page_files
    load_fetched_pages merge_categories merge_product_categories merge_products quarantine_pages
    quarantine_records readmit_quarantined_reviews recover_missed_reviews refresh_products
    resume_language_enrichment scrape_item_load scrape_catalog_load scrape_site_load
    apply_review_edits build_store_from_crawl compact_store redetect_suspect_tags tag_new_store
""".split()


@pytest.fixture
def data(spark, messy_shop):
    return Dataset(spark, messy_shop)


@pytest.fixture
def store(data, tmp_path):
    return Store.working_copy(data, tmp_path)


@pytest.fixture(scope="module")
def loaded(spark, messy_shop, tmp_path_factory):
    """Return the directory of a baseline store with both record feeds loaded successfully."""
    store_dir = tmp_path_factory.mktemp("loaded")
    loads.load_scraped_records(spark, messy_shop, str(store_dir))
    return store_dir


@pytest.fixture
def state(data):
    """Return a function that snapshots all rows in a store directory.

    The watermark table logs every attempt, so it is compared by its effective values rather than its raw rows.
    """

    def take_snapshot(store_dir):
        store = Store.working_copy(data, store_dir)
        watermarks = collect_rows(store.marks.read())
        assert_rows_equal(marks(store.read(tables.REVIEWS)), watermarks)
        rows = {
            key: count
            for key, count in contents(store_dir).items()
            if key[0].stem != PRODUCT_WATERMARKS.name
        }
        return rows, set(watermarks)

    return take_snapshot


@pytest.fixture(scope="class")
def second_runs(spark, request, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("outputs")

    def run_twice(name, folder):
        first_result = collect_rows(
            QUERIES[name](spark, folder, str(output_dir / name))
        )
        first_contents = contents(output_dir / name)
        assert first_result and first_contents
        assert_rows_equal(
            QUERIES[name](spark, folder, str(output_dir / name)), first_result
        )
        assert contents(output_dir / name) == first_contents

    with started_together(request, run_twice) as futures:
        yield futures


@pytest.mark.parametrize("name", WRITING_QUERIES)
@pytest.mark.parametrize("shop", ["messy_shop"])
class TestQueriesThatWrite:
    def test_rerun_is_idempotent(self, second_runs, request, shop, name):
        second_runs[request.node.name].result()


@pytest.mark.parametrize(
    "table",
    [tables.GRANULAR_CATEGORIES, tables.PRODUCTS, tables.PRICES, tables.REVIEWS],
    ids=lambda t: t.name,
)
def test_load_retry_recovers_from_mid_write_crash(
    spark, messy_shop, tmp_path, loaded, crash, state, table
):
    with crash(table):
        loads.load_scraped_records(spark, messy_shop, str(tmp_path))
    loads.load_scraped_records(spark, messy_shop, str(tmp_path))
    assert state(tmp_path) == state(loaded)


@pytest.mark.parametrize(
    "job, table",
    [
        (loads.scrape_site_load, tables.PRICES),
        (loads.scrape_catalog_load, tables.PRODUCTS),
    ],
)
def test_scrape_retry_recovers_from_mid_write_crash(
    spark, messy_shop, tmp_path, crash, state, job, table
):
    expected = collect_rows(job(spark, messy_shop, str(tmp_path / "undisturbed")))
    with crash(table):
        job(spark, messy_shop, str(tmp_path / "crashed"))
    assert_rows_equal(job(spark, messy_shop, str(tmp_path / "crashed")), expected)
    assert state(tmp_path / "crashed") == state(tmp_path / "undisturbed")


def test_load_writes_parent_tables_first_with_deterministic_ids(
    spark, messy_shop, tmp_path, loaded, state, monkeypatch
):
    written_tables, original_append = [], Store.append

    def spy_append(store, table, rows, load_id):
        assert all(parent in written_tables for parent in table.parents.values())
        original_append(store, table, rows, load_id)
        written_tables.append(table)

    monkeypatch.setattr(Store, "append", spy_append)
    loads.load_scraped_records(spark, messy_shop, str(tmp_path))
    assert set(written_tables) == {
        *tables.PRODUCT_TABLES,
        tables.QUARANTINED_RECORDS,
        PRODUCT_WATERMARKS,
    }
    assert state(tmp_path) == state(loaded)


@pytest.mark.parametrize("table", tables.PRODUCT_TABLES, ids=lambda table: table.name)
def test_loaded_rows_satisfy_table_constraints(data, loaded, table):
    store = Store.working_copy(data, loaded)
    keys = collect_rows(store.read(table).select(*table.key))
    new_rows = store.written(table).collect()
    assert new_rows and len(keys) == len(set(keys))
    assert all(row[column] is not None for row in new_rows for column in table.required)
    assert all(
        len(row[column] or "") <= width
        for row in new_rows
        for column, width in table.widths.items()
    )
    for column, parent in table.parents.items():
        assert {(row[column],) for row in new_rows} - {(None,)} <= set(
            collect_rows(store.read(parent).select(*parent.key))
        )


def test_reloading_records_with_new_load_id_adds_no_rows(
    data, store, tmp_path, loaded, state
):
    for load_id in ("records", "once more"):
        Load(store, load_id).run(
            data.scraped_products, data.scraped_reviews, data.currency_symbols
        )
    assert state(tmp_path) == state(loaded)


@pytest.mark.parametrize("small_batch_keys", [0, 1_000_000])
def test_load_into_large_tables_matches_baseline(
    data, store, tmp_path, loaded, state, monkeypatch, small_batch_keys
):
    monkeypatch.setattr("productlake.sources.store.LARGE_TABLE_BYTES", -1)
    monkeypatch.setattr("productlake.sources.store.SMALL_BATCH_KEYS", small_batch_keys)
    for _ in range(2):
        Load(store, "records").run(
            data.scraped_products, data.scraped_reviews, data.currency_symbols
        )
    assert state(tmp_path) == state(loaded)


def test_backfill_restart_skips_completed_months_and_resumes_interrupted_month(
    data, store
):
    records_df = data.scraped_products.filter("month(scraped_at) IN (2, 3)")
    for progress in backfill_by_month(store, records_df, data.currency_symbols):
        if progress.month.month == 3:
            break
    assert collect_rows(store.read(COMPLETED_MONTHS).select("load_id")) == [
        ("month-2024-02-01",)
    ]
    assert store.added_by(tables.PRICES, "month-2024-03-01").isEmpty()
    resumed_progress = [
        (progress.month.month, progress.finished)
        for progress in backfill_by_month(store, records_df, data.currency_symbols)
    ]
    assert resumed_progress == [(3, False), (3, True)]
    assert not store.added_by(tables.PRICES, "month-2024-03-01").isEmpty()
    assert list(backfill_by_month(store, records_df, data.currency_symbols)) == []


def test_catalog_run_stores_only_data_within_crawl_limits(spark, sample_shop, tmp_path):
    loads.scrape_catalog_load(spark, sample_shop, str(tmp_path))
    shop = one_by_one.shop(sample_shop)
    store = Store(spark, tmp_path)
    runs = [run for run in shop.runs.values() if run.run_kind == "catalog"]
    visits = {
        item.fetch_id: (run, item)
        for run in runs
        for _, (_, item) in shop.taken_from(run, run.start_url)
    }.values()
    new_item_ids = {
        item.item_id for _, item in visits if item.complete
    } - shop.products.keys()
    valid_visits = [
        (run, item)
        for run, item in visits
        if item.item_id in new_item_ids or item.item_id in shop.products
    ]
    review_keys = {
        (item.item_id, review.user_id)
        for run, item in valid_visits
        for review in shop.fresh_reviews_read(run, item)
    }
    assert_rows_equal(
        store.read(tables.PRODUCTS).select("item_id"),
        [(item_id,) for item_id in new_item_ids],
    )
    assert_rows_equal(
        store.read(tables.PRICES).select("source_id", "price"),
        [
            (item.fetch_id, item.price)
            for _, item in valid_visits
            if shop.priced([item])
        ],
    )
    assert_rows_equal(
        store.read(tables.REVIEWS).select("item_id", "user_id"),
        [key for key in review_keys if None not in key],
    )
    quarantined = set(
        collect_rows(
            store.read(tables.QUARANTINED_PAGES).select(
                "fetch_id", "url", "page_kind", "reason"
            )
        )
    )
    assert quarantined and quarantined <= set(shop.quarantine_pages())


@pytest.mark.parametrize(
    "job, passed, failed",
    [
        (page_jobs.ingest, page_jobs.CLEAN_PAGES, page_jobs.QUARANTINED_FETCHES),
        (page_jobs.screen, page_jobs.LOADABLE_PAGES, tables.QUARANTINED_PAGES),
    ],
    ids=["ingest", "screen"],
)
def test_each_fetch_is_routed_intact_to_exactly_one_table(
    data, store, job, passed, failed
):
    job(store, data.shop_pages, "a")
    routed_df = (
        store.read(passed)
        .select(*tables.FETCH_COLUMNS)
        .union(store.read(failed).select(*tables.FETCH_COLUMNS))
    )
    assert_rows_equal(routed_df, set(collect_rows(data.shop_pages)))
    assert all(
        f"/{column}=" in path
        for column in passed.partition_by
        for path in store.read(passed).inputFiles()
    )


def test_invalid_records_are_quarantined_intact_and_counted(data, store):
    violations = upkeep.check_records(
        store, data.scraped_products, data.scraped_reviews, data.currency_symbols, "a"
    ).collect()
    records_by_id = {
        row.record_id: row.asDict() for row in data.scraped_reviews.collect()
    }
    for row in violations:
        if row.feed == "scraped_reviews":
            payload = json.loads(row.record)
            payload |= {
                name: datetime.fromisoformat(payload[name])
                for name in payload.keys() & {"scraped_at", "post_timestamp"}
            }
            assert payload == {
                name: value
                for name, value in records_by_id[int(row.record_key)].items()
                if value is not None
            }
    counts = Counter((row.feed, row.reason) for row in violations)
    assert_rows_equal(
        store.read(upkeep.VIOLATION_COUNTS),
        [(*key, count, "a") for key, count in counts.items()],
    )


def test_import_rejects_ids_that_collide_with_loaded_rows(spark, data, tmp_path):
    store = Store(spark, tmp_path)
    store.insert(
        tables.REVIEWS, spark.sql("SELECT 7L AS review_id, 'pp_0' AS item_id"), "a load"
    )
    with pytest.raises(ValueError, match="reviews already use ids"):
        upkeep.import_exported_tables(store, data)
    assert store.read(tables.PRODUCTS).isEmpty()


def test_incremental_refresh_writes_only_newer_records(spark, data, store):
    for load_id, condition in (
        ("late", "month(scraped_at) > 2"),
        ("early", "month(scraped_at) <= 2"),
        ("again", "true"),
    ):
        upkeep.refresh(store, data.scraped_products.filter(condition), load_id)
    _, expected = run_duckdb(data.folder, load_duckdb_sql("refresh_products"))
    assert_rows_equal(upkeep.current_products(store), expected)
    assert store.added_by(upkeep.CURRENT_PRODUCTS, "again").isEmpty()


def test_review_recovery_is_idempotent(data, store):
    assert not upkeep.recover_reviews(store, data.scraped_reviews, "first").isEmpty()
    assert upkeep.recover_reviews(store, data.scraped_reviews, "second").isEmpty()


def test_compaction_leaves_no_orphaned_tags_and_is_idempotent(spark, data, tmp_path):
    first_store = Store(spark, tmp_path / "once")
    second_store = Store(spark, tmp_path / "twice")
    retained_df = upkeep.compact_reviews(
        data.reviews, data.review_languages, first_store
    )
    reviews_df = first_store.read(tables.REVIEWS)
    tags_df = first_store.read(tables.REVIEW_LANGUAGES)
    assert_rows_equal(
        reviews_df.select(*data.reviews.columns),
        collect_rows(data.reviews.join(retained_df, "review_id", "left_semi")),
    )
    assert_rows_equal(
        tags_df.select("review_id", "tag_id"),
        collect_rows(retained_df.select("review_id", "tag_id").dropna()),
    )
    upkeep.compact_reviews(reviews_df, tags_df, second_store)
    assert contents(tmp_path / "twice") == contents(tmp_path / "once")


def test_review_keys_depend_only_on_item_id_and_user_id(data):
    key_rows = collect_rows(assign_stable_keys(data.scraped_reviews, data.reviews))
    stored_ids = {
        row[1:]: row[0]
        for row in sorted(
            collect_rows(data.reviews.select("review_id", "item_id", "user_id")),
            reverse=True,
        )
    }
    assert {row[:2] for row in key_rows} == set(
        collect_rows(data.scraped_reviews.select("item_id", "user_id").dropna())
    )
    assert all(
        stored_id == stored_ids.get((item_id, user_id)) and stored_id in (None, key)
        for item_id, user_id, stored_id, key in key_rows
    )
    assert len({key for *_, key in key_rows}) == len(key_rows)
    assert set(
        collect_rows(
            assign_stable_keys(
                data.scraped_reviews.filter("page_no = 1").repartition(3), data.reviews
            )
        )
    ) < set(key_rows)


def test_key_collision_raises_error(spark):
    record_df = spark.sql("SELECT 'pp_1' AS item_id, 7L AS user_id")
    colliding_df = record_df.selectExpr(
        "xxhash64(item_id, user_id) AS review_id", "'pp_2' AS item_id", "user_id"
    )
    with pytest.raises(KeyCollisionError, match="review 7 of pp_1"):
        assign_stable_keys(record_df, colliding_df)


def test_budgeted_runs_process_lowest_pending_ids_first_and_recover_from_crash(
    data, store, crash
):
    pending_ids = sorted(
        row[0] for row in run_duckdb(data.folder, load_duckdb_sql("pending_reviews"))[1]
    )
    with crash(tables.REVIEW_LANGUAGES, "backlog-2"):
        enrich.process_backlog(store, budget=60)
    enrich.process_backlog(store, budget=60)
    tags = sorted(
        collect_rows(enrich.get_backlog_tags(store).select("review_id", "run_no"))
    )
    assert [review_id for review_id, _ in tags] == pending_ids
    assert [review_id for review_id, run_no in tags if run_no == 1] == pending_ids[:60]
    assert max(Counter(run_no for _, run_no in tags).values()) == 60


def test_retried_enrichment_writes_exactly_the_budgeted_rows(data, store, crash):
    pending_rows = sorted(
        row[:1]
        for row in run_duckdb(data.folder, load_duckdb_sql("pending_reviews"))[1]
    )
    with crash(tables.REVIEW_LANGUAGES):
        enrich.enrich(store, "a", budget=40)
    for _ in range(2):
        enrich.enrich(store, "a", budget=40)
        assert_rows_equal(
            store.written(tables.REVIEW_LANGUAGES).select("review_id"),
            pending_rows[:40],
        )


def test_reply_parsing_tolerates_duplicate_json_keys_and_accepts_only_integer_codes(
    spark, build_shop
):
    # Synthetic API replies.
    success_fields = '"success": true, "results": [{"language_name": "Polish", "percentage": 87, "y": 1, "y": 2}]'
    expected_by_body = {
        f'{{{success_fields}, "x": 1, "x": 2}}': ("ok", "Polish", 87.0, None),
        '{"success": false, "error": {"code": 104.7}}': ("error", None, None, None),
        '{"success": false, "error": {"code": true}}': ("error", None, None, None),
        '{"success": false, "error": {"code": "104"}}': ("error", None, None, None),
        '[{"success": true}]': ("malformed", None, None, None),
        '{"success": false, "error": {"code": 104, "info": {"a": 1, "a": 2}}}': (
            "quota",
            None,
            None,
            104,
        ),
        f"{{{success_fields}}}": ("ok", "Polish", 87.0, None),
    }
    dataset_dir = build_shop(
        language_replies=[
            (n, 1, n, datetime(2024, 7, 1), body)
            for n, body in enumerate(expected_by_body)
        ],
        reviews=[dict(review_id=n) for n in range(len(expected_by_body))],
    )
    classified_df = QUERIES["classify_language_replies"](spark, dataset_dir)
    assert_rows_equal(
        classified_df,
        [(n, n, *expected) for n, expected in enumerate(expected_by_body.values())],
    )
    assert_rows_equal(
        QUERIES["enrich_from_replies"](spark, dataset_dir), [(0, 0, "Polish", 87)]
    )


def test_each_price_history_page_includes_full_series_stats(spark, build_shop):
    prices = [
        (n, "pp_1", price, "USD", datetime(2024, 1, n), None)
        for n, price in enumerate([5.0, 1.0, 9.0, 4.0, 3.0], 1)
    ]
    pages_df = QUERIES["price_history_pages"](
        spark, build_shop(prices=prices), page_size=2
    )
    assert_rows_equal(
        pages_df.select("page_no", *pages_df.columns[-3:]),
        [(n, 3.0, 1.0, 9.0) for n in range(3)],
    )


def test_failed_replies_are_logged(data, store):
    enrich.store_replies(store, data.language_replies, "a")
    _, replies = run_duckdb(data.folder, load_duckdb_sql("classify_language_replies"))
    failed_replies = [
        row[:3] for row in replies if row[2] in ("quota", "error", "malformed")
    ]
    assert_rows_equal(
        store.read(enrich.FAILED_REPLIES).select("reply_id", "review_id", "status"),
        failed_replies,
    )


@pytest.mark.parametrize("source", ["scraped", "stored"])
@pytest.mark.parametrize("task_rows", [11, DEFAULT_TASK_ROWS])
def test_paginated_documents_reassemble_into_full_documents(
    spark, messy_shop, source, task_rows
):
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        pages_df = QUERIES[f"assemble_{source}_product_pages"](
            spark, messy_shop, page_size=3
        )
        documents = {}
    page_no_idx = pages_df.columns.index("page_no")
    for row in sorted(collect_rows(pages_df), key=lambda row: row[page_no_idx]):
        header, arrays = row[:page_no_idx], row[page_no_idx + 1 :]
        assert max(map(len, arrays)) <= 3
        accumulated = (
            documents[row[0]][page_no_idx:] if row[page_no_idx] else [()] * len(arrays)
        )
        documents[row[0]] = (
            *header,
            *(acc + chunk for acc, chunk in zip(accumulated, arrays)),
        )
    assert_rows_equal(
        QUERIES[f"assemble_{source}_products"](spark, messy_shop), documents.values()
    )
