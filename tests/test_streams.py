"""Test streaming jobs with non-default arrival orders and micro-batch boundaries, including crash recovery."""

from datetime import datetime

import pytest

from productlake.jobs.enrich import saved_detector
from productlake.operators.languages import untagged
from productlake.plans import load_duckdb_sql, streams
from productlake.sources import feeds
from productlake.sources.feeds import Dataset
from productlake.sources.folders import BUCKET_BYTES_SETTING
from productlake.sources.replay import FeedReplay, run_replays, epoch_seconds_sql
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRICES,
    PRODUCTS,
    QUARANTINED_PAGES,
    QUARANTINED_RECORDS,
    REVIEW_LANGUAGES,
    REVIEWS,
    Table,
)
from productlake.streaming import pages, prices, reviews
from tests.support import one_by_one
from tests.support.compare import (
    assert_rows_equal,
    contents,
    collect_rows,
    run_duckdb,
    settings,
)
from tests.support.lamp_shop import product, review


@pytest.fixture
def data(spark, messy_shop):
    return Dataset(spark, messy_shop)


@pytest.fixture
def store(data, tmp_path):
    return Store.working_copy(data, tmp_path / "store")


@pytest.fixture
def shuffled(tmp_path_factory):
    """Return a factory that replays a feed in its random file order, so duplicates land in different micro-batches."""
    return lambda feed, num_deliveries: FeedReplay(
        feed.selectExpr("*", "monotonically_increasing_id() AS arrival"),
        "arrival",
        tmp_path_factory.mktemp("replay"),
        num_deliveries,
    )


@pytest.fixture(autouse=True)
def frequent_compaction(spark, request, monkeypatch):
    """For tests parametrized over two crash tables, force bucketed compaction before each batch in the second case."""
    table = (
        request.getfixturevalue("table") if "table" in request.fixturenames else None
    )
    if table in (
        pages.CRAWL_HEALTH,
        prices.CURRENT_PRICES,
        prices.LAST_PRICES,
        reviews.REVIEW_WATERMARKS,
        reviews.ATTACHED_REVIEWS,
    ):
        monkeypatch.setattr("productlake.streaming.batches.TIDY_EVERY", 1)
        monkeypatch.setattr(Store, "is_crowded", lambda *_: True)
    with settings(spark, {BUCKET_BYTES_SETTING: 2_000}):
        yield


def query_expected_rows(data, name):
    return run_duckdb(data.folder, load_duckdb_sql(name))[1]


def replay_with_crash(crash_context, start_query, *replays):
    with crash_context:
        run_replays(start_query, *replays)
    run_replays(start_query, *replays)


def test_page_load_recovers_from_crash(data, store, shuffled, crash):
    def start_query(fetches):
        return pages.start_page_load(fetches, store, data.currency_symbols)

    replay_with_crash(
        crash(PRICES, "page_load-1"), start_query, shuffled(data.shop_pages, 2)
    )
    reference = one_by_one.shop(data.folder)
    assert_rows_equal(pages.build_page_load_report(store), reference.stream_page_load())
    expected_products = [
        (item_id, *first_seen)
        for item_id, is_new, *first_seen, _, _ in reference.stream_page_load()
        if is_new
    ]
    assert_rows_equal(
        store.written(PRODUCTS).select("item_id", "first_seen_at", "granular_cat_id"),
        expected_products,
    )
    expected_quarantined = [
        row for row in reference.quarantine_pages() if row[2] in ("item", "review")
    ]
    assert_rows_equal(
        store.read(QUARANTINED_PAGES).select("fetch_id", "url", "page_kind", "reason"),
        expected_quarantined,
    )
    new_reviews = store.written(REVIEWS).collect()
    assert new_reviews and all(
        row.post_timestamp > reference.marks.get(row.item_id, datetime.min)
        for row in new_reviews
    )
    assert len(
        {(row.item_id, row.user_id, row.post_timestamp) for row in new_reviews}
    ) == len(new_reviews)


def test_pages_in_reverse_order_keep_earliest_product_record_and_all_reviews(
    spark, build_shop, tmp_path, crash
):
    page_rows = [
        (
            1,
            1,
            "/pp_1.html",
            "item",
            None,
            datetime(2024, 7, 1),
            product(1).replace("c_1", "c_2"),
        ),
        (2, 1, "/pp_1.html", "item", None, datetime(2024, 7, 2), product(1)),
        (3, 1, "/pp_1.html", "review", 0, datetime(2024, 7, 3), review(1, 0)),
    ]
    data = Dataset(
        spark, build_shop(shop_pages=page_rows, currency_symbols=[("zł", "PLN")])
    )
    store = Store(spark, tmp_path)
    replay = FeedReplay(data.shop_pages, "-fetch_id", tmp_path / "replay")
    replay_with_crash(
        crash(REVIEWS),
        lambda stream: pages.start_page_load(stream, store, data.currency_symbols),
        replay,
    )
    stored_data = Dataset(spark, tmp_path)
    assert_rows_equal(
        stored_data.products.select("first_seen_at", "granular_cat_id"),
        [(datetime(2024, 7, 1), "c_2")],
    )
    assert_rows_equal(stored_data.reviews.select("item_id", "user_id"), [("pp_1", 10)])
    assert store.read(QUARANTINED_RECORDS).isEmpty()


def test_out_of_order_price_is_quarantined(spark, build_shop, tmp_path):
    records = [
        dict(
            scrape_id=n,
            scraped_at=datetime(2024, 7, day),
            item_id="pp_1",
            price=float(day),
            currency_symbol="$",
        )
        for n, day in enumerate([2, 1, 3])
    ]
    data = Dataset(
        spark, build_shop(scraped_products=records, currency_symbols=[("$", "USD")])
    )
    store = Store(spark, tmp_path)
    replay = FeedReplay(data.scraped_products, "scrape_id", tmp_path / "replay")
    run_replays(
        lambda stream: prices.start_price_changes(stream, store, data.currency_symbols),
        replay,
    )
    assert_rows_equal(
        store.read(prices.PRICE_CHANGES).select("old_price", "new_price"), [(2.0, 3.0)]
    )
    assert_rows_equal(
        store.read(QUARANTINED_RECORDS).select("record_key", "reason"),
        [("1", "out_of_order")],
    )


@pytest.mark.parametrize(
    "table", [pages.FETCH_LOG, pages.CRAWL_HEALTH], ids=lambda table: table.name
)
def test_crawl_health_recovers_from_crash(data, store, shuffled, crash, table):
    replay_with_crash(
        crash(table, "crawl_health-1"),
        lambda stream: pages.start_crawl_health(stream, store),
        shuffled(data.shop_pages, 4),
    )
    assert_rows_equal(
        pages.crawl_health(store), query_expected_rows(data, "stream_crawl_health")
    )


def test_running_query_processes_files_as_they_arrive(spark, data, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = pages.start_crawl_health(
        feeds.read_stream(spark, str(input_dir), feeds.SHOP_PAGE_COLUMNS),
        store,
        every="100 milliseconds",
    )
    try:
        for predicate in ("run_id < 9", "run_id > 5"):
            data.shop_pages.filter(predicate).write.parquet(
                str(input_dir), mode="append"
            )
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        pages.crawl_health(store), query_expected_rows(data, "stream_crawl_health")
    )


@pytest.mark.parametrize(
    "table", [prices.PRICE_LOG, prices.CURRENT_PRICES], ids=lambda table: table.name
)
def test_current_prices_recovers_from_crash(data, store, shuffled, crash, table):
    def start_query(records):
        return prices.start_current_prices(records, store, data.currency_symbols)

    replay_with_crash(
        crash(table, "current_prices-1"),
        start_query,
        shuffled(data.scraped_products, 4),
    )
    assert_rows_equal(
        prices.current_prices(store), query_expected_rows(data, "stream_latest_prices")
    )


@pytest.mark.parametrize(
    "table", [prices.PRICE_CHANGES, prices.LAST_PRICES], ids=lambda table: table.name
)
def test_price_changes_ignores_redelivered_records(data, store, tmp_path, crash, table):
    def start_query(records):
        return prices.start_price_changes(records, store, data.currency_symbols)

    duplicated_feed = data.scraped_products.selectExpr(
        "*",
        f"explode(array({epoch_seconds_sql('scraped_at')}, 10000000000 + scrape_id)) AS arrival",
    )
    replay_with_crash(
        crash(table, "price_changes-1"),
        start_query,
        FeedReplay(duplicated_feed, "arrival", tmp_path / "replay", 4),
    )
    assert_rows_equal(
        store.read(prices.PRICE_CHANGES).drop("load_id"),
        query_expected_rows(data, "stream_price_changes"),
    )
    assert store.read(QUARANTINED_RECORDS).isEmpty()


@pytest.mark.parametrize(
    "table", [REVIEWS, reviews.REVIEW_WATERMARKS], ids=lambda table: table.name
)
def test_new_reviews_recovers_from_crash(data, store, tmp_path, crash, table):
    replay = FeedReplay(
        data.scraped_reviews, epoch_seconds_sql("scraped_at"), tmp_path / "replay", 4
    )
    replay_with_crash(
        crash(table, "new_reviews-1"),
        lambda records: reviews.start_new_reviews(records, store),
        replay,
    )
    new_reviews = store.written(REVIEWS).select(
        "item_id", "user_id", "source_id", "scraped_at", "post_timestamp"
    )
    assert_rows_equal(new_reviews, query_expected_rows(data, "stream_new_reviews"))
    expected_quarantined = [
        row[1:]
        for row in query_expected_rows(data, "quarantine_records")
        if row[0] == "scraped_reviews" and row[2] != "unknown_item"
    ]
    assert_rows_equal(
        store.read(QUARANTINED_RECORDS).selectExpr("bigint(record_key)", "reason"),
        expected_quarantined,
    )


@pytest.mark.parametrize(
    "table", [reviews.VISITS, reviews.ATTACHED_REVIEWS], ids=lambda table: table.name
)
def test_review_attachment_recovers_from_crash(data, store, shuffled, crash, table):
    replays = shuffled(data.scraped_reviews, 2), shuffled(data.scraped_products, 4)
    replay_with_crash(
        crash(table, "attach_reviews-1"),
        lambda *inputs: reviews.start_review_attachment(*inputs, store),
        *replays,
    )
    expected = query_expected_rows(data, "stream_attach_reviews")
    assert_rows_equal(
        store.read(reviews.ATTACHED_REVIEWS).select(
            "record_id", "scrape_id", "user_id", "item_id", "item_name"
        ),
        expected,
    )
    unmatched_ids = set(collect_rows(data.scraped_reviews.select("record_id"))) - {
        row[:1] for row in expected
    }
    assert_rows_equal(
        reviews.report_unattached_reviews(store, "end").select("record_id"),
        unmatched_ids,
    )


def test_review_attachment_handles_null_and_duplicate_keys_without_rescanning_visits(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    original_insert = Store.insert
    scanned_files = []

    def insert_spy(self, table, rows, *args, **kwargs):
        scanned_files.extend(path for path in rows.inputFiles() if "/visits" in path)
        original_insert(self, table, rows, *args, **kwargs)

    def build_replay(name, columns, rows, schema_ddl):
        rows = spark.createDataFrame(rows, f"arrival int, {schema_ddl}")
        conformed_df = (
            Table(name, dict(columns, arrival="int"), key=())
            .conform(rows)
            .drop("load_id")
        )
        for arrival in range(3):
            conformed_df.filter(f"arrival = {arrival}").write.parquet(
                str(tmp_path / f"{name}/waiting/delivery={arrival}")
            )
        return FeedReplay(conformed_df.drop("arrival"), "arrival", tmp_path / name)

    visits = [
        (0, 1, "pp_1", None),
        (0, 1, "pp_1", None),
        (1, 1, "pp_1", None),
        (1, 2, "pp_2", ""),
        (0, 3, None, "x"),
    ]
    edge_case_visits = [
        (0, None, "pp_4", "a"),
        (0, None, "pp_5", "b"),
        (1, None, "pp_6", "c"),
    ]
    edge_case_visits += [(0, 7, "pp_7", "d"), (0, 7, "pp_8", "e")]
    visits += edge_case_visits
    records = [
        (0, 10, 1),
        (0, 10, 1),
        (1, 10, 1),
        (1, 11, 1),
        (0, 12, 2),
        (1, 12, 2),
        (0, 13, 3),
        (1, 14, None),
    ]
    replays = (
        build_replay(
            "records",
            feeds.SCRAPED_REVIEW_COLUMNS,
            [*records, (0, 15, None)],
            "record_id long, scrape_id long",
        ),
        build_replay(
            "products",
            feeds.SCRAPED_PRODUCT_COLUMNS,
            visits,
            "scrape_id long, item_id string, item_name string",
        ),
    )
    monkeypatch.setattr(Store, "insert", insert_spy)
    run_replays(
        lambda *inputs: reviews.start_review_attachment(*inputs, store), *replays
    )
    scanned_by_writes = list(scanned_files)
    assert_rows_equal(
        store.read(reviews.ATTACHED_REVIEWS).select(
            "record_id", "item_id", "item_name"
        ),
        [(10, "pp_1", None), (11, "pp_1", None), (12, "pp_2", "")],
    )
    assert_rows_equal(
        store.read(reviews.VISITS).select(*reviews.VISITS.columns),
        [
            (1, "pp_1", None),
            (2, "pp_2", ""),
            *(visit[1:] for visit in edge_case_visits),
        ],
    )
    assert_rows_equal(
        reviews.report_unattached_reviews(store, "end").select("record_id"),
        [(13,), (14,), (15,)],
    )
    assert not scanned_by_writes


def test_language_tagging_matches_batch_detector(data, store, shuffled, crash):
    detector = saved_detector(store)
    replay = shuffled(data.reviews.union(data.reviews), 3)
    crash_context = crash(REVIEW_LANGUAGES, "language_tagging-0")
    replay_with_crash(
        crash_context,
        lambda stream: reviews.start_language_tagging(stream, store, detector),
        replay,
    )
    tags = store.written(REVIEW_LANGUAGES).select(
        "review_id", "detected_language", "certainty_percentage"
    )
    assert_rows_equal(
        tags,
        collect_rows(detector.detect(untagged(data.reviews, data.review_languages))),
    )


def test_replay_resumes_from_checkpoint_and_is_idempotent(spark, data, tmp_path, crash):
    with crash(prices.PRICE_CHANGES):
        streams.stream_price_changes(spark, data.folder, str(tmp_path))
    assert_rows_equal(
        streams.stream_price_changes(spark, data.folder, str(tmp_path)),
        query_expected_rows(data, "stream_price_changes"),
    )
    contents_before = contents(tmp_path)
    streams.stream_price_changes(spark, data.folder, str(tmp_path))
    assert contents(tmp_path) == contents_before
