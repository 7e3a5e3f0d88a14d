"""Tests for write amplification, file listing and scan cost in long-running streams, using synthetic reviews."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from productlake.jobs.enrich import enrich
from productlake.operators import languages
from productlake.sources import probes
from productlake.sources.feeds import SCRAPED_REVIEW_COLUMNS, Dataset, read_stream
from productlake.sources.folders import (
    BUCKET_BYTES_SETTING,
    MERGE_BYTES_SETTING,
    TableFolder,
)
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRODUCTS,
    QUARANTINED_RECORDS,
    REVIEW_LANGUAGES,
    REVIEWS,
)
from productlake.streaming import pages, reviews
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
)

STORED_REVIEW_COUNT = 60_000


def products(spark, start, stop, name="first"):
    columns = (
        "'pp_' || id AS item_id",
        f"'{name}' AS item_name",
        "sha2(string(id), 512) AS item_description",
    )
    return spark.range(start, stop, numPartitions=1).selectExpr(*columns)


def total_parquet_bytes(store_dir):
    return sum(path.stat().st_size for path in store_dir.rglob("*.parquet"))


def count_scanned_rows(df):
    """Execute the query and return the number of rows the Parquet scans output after data skipping."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


@pytest.fixture
def bucketed(spark, tmp_path):
    """Yield a store with three reviews per product, spread across about a dozen buckets."""
    store = Store(spark, tmp_path / "store")
    columns = "id AS review_id", "'pp_' || id % 20000 AS item_id", "id AS user_id"
    reviews_df = spark.range(STORED_REVIEW_COUNT).selectExpr(
        *columns, "sha2(string(id), 256) AS review_text"
    )
    with settings(spark, {BUCKET_BYTES_SETTING: 500_000}):
        store.insert(REVIEWS, reviews_df, "import")
        store.compact(REVIEWS)
        assert store.folder(REVIEWS).buckets >= 8
        yield store


def test_micro_batch_writes_and_file_listings_scale_with_new_data(
    spark, bucketed, sample_shop, tmp_path, crash
):
    input_dir = tmp_path / "inbox"
    archive_dir = tmp_path / "archive"
    schema = pq.read_schema(f"{sample_shop}/scraped_reviews.parquet")
    base_layer = bucketed.folder(REVIEWS)
    table_bytes = bucketed.size(REVIEWS)
    input_dir.mkdir()

    def write_batch(batch_id):
        timestamp = datetime(2024, 7, 1) + timedelta(days=batch_id)
        ids = range(100 * batch_id, 100 * batch_id + 100)
        timestamp_fields = dict(scraped_at=timestamp, post_timestamp=timestamp)
        rows = [
            dict(timestamp_fields, record_id=n, item_id=f"pp_{n}", user_id=-n - 1)
            for n in ids
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_dir / f"{batch_id}.parquet"
        )

    def run_stream():
        stream_df = read_stream(
            spark,
            str(input_dir),
            SCRAPED_REVIEW_COLUMNS,
            bytes_per_batch=6_000,
            archive=str(archive_dir),
        )
        reviews.start_new_reviews(stream_df, bucketed).awaitTermination()

    run_stream()
    bytes_before = total_parquet_bytes(tmp_path / "store")
    input_file_counts = []
    for first_batch_id in range(0, 20, 4):
        for batch_id in range(first_batch_id, first_batch_id + 4):
            write_batch(batch_id)
        input_file_counts.append(len(list(input_dir.iterdir())))
        if first_batch_id == 8:
            with crash(REVIEWS, "new_reviews-11"):
                run_stream()
        run_stream()
    added_df = bucketed.read(REVIEWS).filter("user_id < 0")
    assert_rows_equal(added_df.select("user_id"), [(-n - 1,) for n in range(2_000)])
    assert added_df.select("load_id").distinct().count() == 20
    affected_buckets_df = added_df.select(
        "load_id", probes.compute_bucket(["item_id"], base_layer.buckets)
    ).distinct()
    assert affected_buckets_df.count() == 20 * base_layer.buckets
    assert total_parquet_bytes(tmp_path / "store") - bytes_before < table_bytes / 4
    assert (
        bucketed.folder(REVIEWS).layers[-1] == base_layer
        and len(bucketed.folder(REVIEWS).layers) <= 4
    )
    assert (
        max(input_file_counts) <= 6
        and len([*archive_dir.rglob("*.parquet"), *input_dir.iterdir()]) == 20
    )


def test_merge_bounds_write_amplification_and_skips_large_layers(spark, tmp_path):
    store = Store(spark, tmp_path)

    def append_and_merge(batch_id):
        store.append(
            PRODUCTS, products(spark, 1_000 * batch_id, 1_000 * (batch_id + 1)), "a"
        )
        store.merge_recent(PRODUCTS)
        return store.folder(PRODUCTS).layers

    assert max(len(append_and_merge(batch_id)) for batch_id in range(12)) <= 4
    assert len(list((tmp_path / "_generations/products").iterdir())) <= 6
    # A full rewrite on every merge would write 7.5 times the final table size.
    assert total_parquet_bytes(tmp_path) < 4 * store.size(PRODUCTS)
    with settings(spark, {MERGE_BYTES_SETTING: 1}):
        older_layers = store.folder(PRODUCTS).layers[1:]
        assert append_and_merge(12)[2:] == older_layers
    assert_rows_equal(
        store.read(PRODUCTS).select("item_id"), [(f"pp_{n}",) for n in range(13_000)]
    )


@pytest.mark.parametrize(
    "table, fold, kept",
    [
        (QUARANTINED_RECORDS, pages._filter_still_pending, 7),
        (reviews.ATTACHED_REVIEWS, reviews._filter_unattached, -7),
    ],
    ids=["pages", "attaching"],
)
def test_merging_pending_reviews_prunes_buckets_by_key(
    spark, tmp_path, table, fold, kept
):
    store = Store(spark, tmp_path)
    id_exprs = ("id AS record_id", "id AS scrape_id")
    with settings(spark, {BUCKET_BYTES_SETTING: 10_000}):
        store.append(
            table,
            spark.range(20_000).selectExpr(
                *id_exprs, "id AS record_key", "'unknown_item' AS reason"
            ),
            "a",
        )
        store.compact(table)
    remaining_df = fold(store, spark.range(-7, 8, 14).selectExpr(*id_exprs)).select(
        "record_id"
    )
    assert len(remaining_df.inputFiles()) <= 2 < store.folder(table).buckets
    assert_rows_equal(remaining_df, [(kept,)])


def test_all_readers_see_updates_and_deletes_across_layers_even_after_failed_merge(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path, namespace="layered_store")
    expected = [("pp_0", "third"), *((f"pp_{n}", "first") for n in range(2, 2_001))]

    def assert_readers_see_latest():
        for df in (
            store.read(PRODUCTS),
            Dataset(spark, tmp_path).products,
            spark.table("layered_store.products"),
        ):
            assert_rows_equal(df.select("item_id", "item_name"), expected)

    store.insert(PRODUCTS, products(spark, 0, 2_000), "a")
    store.replace(PRODUCTS, products(spark, 0, 1, "second"))
    store.set_aside(PRODUCTS)
    store.insert(PRODUCTS, products(spark, 1_999, 2_001), "b")
    store.replace(PRODUCTS, products(spark, 0, 2, "third"))
    store.remove(PRODUCTS, products(spark, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableFolder, "publish", lambda _: 1 / 0)
        store.merge_recent(PRODUCTS)
    assert_readers_see_latest()
    with settings(spark, {BUCKET_BYTES_SETTING: 2_000}):
        store.merge_recent(PRODUCTS)
    assert_readers_see_latest()
    matched_df = store.read(PRODUCTS, needed=products(spark, 0, 3).select("item_id"))
    assert_rows_equal(matched_df.select("item_id", "item_name"), expected[:2])
    assert not {layer.path for layer in store.folder(PRODUCTS).layers} & set(
        store.released(PRODUCTS)
    )
    store.compact(PRODUCTS)
    assert_readers_see_latest()
    assert store.folder(PRODUCTS).below is None


def test_lookup_with_keys_in_every_bucket_skips_most_row_groups(
    spark, bucketed, monkeypatch
):
    existing_ids = random.Random(1).sample(range(20_000), 30)
    keys = (
        [f"pp_{n}" for n in existing_ids]
        + [f"pp_{n}'new" for n in range(0, 20_000, 50)]
        + [None]
    )
    keys_df = spark.createDataFrame(pa.table({"item_id": keys}))
    expected = [
        (n + 20_000 * review_idx,) for n in existing_ids for review_idx in range(3)
    ]
    matched_df = bucketed.read(REVIEWS, keys_df).select("review_id")
    assert len(matched_df.inputFiles()) == bucketed.folder(
        REVIEWS
    ).buckets and "In(item_id" in get_physical_plan(matched_df)
    assert len(expected) <= count_scanned_rows(matched_df) < STORED_REVIEW_COUNT / 5
    assert_rows_equal(matched_df, expected)
    monkeypatch.setattr(probes, "MAX_PUSHED_KEYS", 10)
    assert set(expected) <= set(
        collect_rows(bucketed.read(REVIEWS, keys_df).select("review_id"))
    )


@pytest.mark.parametrize(
    "ids, most, ranges",
    [
        ([None], 3, []),
        ([7, 7, None], 3, [(7, 7)]),
        ([1, 2, 3, 10, 12, 500, 501], 3, [(1, 3), (10, 12), (500, 501)]),
        ([1, 2, 3, 10, 12, 500, 501], 1, [(1, 501)]),
        (
            [-(2**63), -1, 0, 2**63 - 1],
            9,
            [(-(2**63), -(2**63)), (-1, 0), (2**63 - 1, 2**63 - 1)],
        ),
    ],
)
def test_ranges_cover_all_ids_and_exclude_largest_gaps(
    spark, monkeypatch, ids, most, ranges
):
    ids_df = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))
    assert probes.compute_covering_ranges(ids_df, "id", most) == ranges
    monkeypatch.setattr(probes, "MAX_PUSHED_KEYS", 0)
    assert_rows_equal(
        probes.KeyProbe(ids_df, ["id"]).narrow(ids_df),
        [(n,) for n in ids if n is not None],
    )


def test_lookup_exceeding_key_pushdown_limit_still_skips_most_row_groups(
    spark, tmp_path
):
    store, row_count = Store(spark, tmp_path), 300_000
    with settings(
        spark, {BUCKET_BYTES_SETTING: 500_000, "spark.sql.adaptive.enabled": False}
    ):
        store.append(
            REVIEW_LANGUAGES,
            spark.range(row_count).selectExpr("id AS tag_id", "id AS review_id"),
            "import",
        )
        store.compact(REVIEW_LANGUAGES)
        sparse_ids_df = spark.range(0, row_count, 100_000)
        recent_ids_df = spark.range(row_count - 5_000, row_count + 15_000)
        keys_df = sparse_ids_df.union(recent_ids_df).toDF("review_id")
        matched_df = store.read(REVIEW_LANGUAGES, keys_df).select("review_id")
        assert (
            store.folder(REVIEW_LANGUAGES).buckets > 1
            and keys_df.count() > probes.MAX_PUSHED_KEYS
        )
        assert count_scanned_rows(matched_df) < row_count / 5
        assert_rows_equal(
            matched_df, collect_rows(keys_df.filter(f"review_id < {row_count}"))
        )


def test_tagging_new_reviews_does_not_scan_existing_review_text(
    spark, bucketed, monkeypatch
):
    original_with_ids = languages.with_ids
    scanned_row_counts = []

    def spy_with_ids(texts, ids):
        with settings(spark, {"spark.sql.adaptive.enabled": False}):
            scanned_row_counts.append(count_scanned_rows(texts.select("review_text")))
        return original_with_ids(texts, ids)

    monkeypatch.setattr(languages, "with_ids", spy_with_ids)
    bucketed.insert(
        REVIEW_LANGUAGES,
        bucketed.read(REVIEWS).selectExpr("review_id", "review_id AS tag_id"),
        "import",
    )
    new_reviews_df = spark.range(50).selectExpr(
        "'pp_' || id AS item_id", "-id AS user_id", "'good' AS review_text"
    )
    bucketed.insert_numbered(
        REVIEWS, new_reviews_df, "new", ["item_id", "user_id"], among="false"
    )
    detector = languages.LanguageDetector.train(
        new_reviews_df.selectExpr("review_text", "'English' AS language_name")
    )
    assert enrich(bucketed, "new", None, detector)
    assert_rows_equal(
        bucketed.added_by(REVIEW_LANGUAGES, "new").groupBy("detected_language").count(),
        [("English", 50)],
    )
    assert scanned_row_counts == [50]


def test_rejects_archive_inside_source_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="arrive again"):
        read_stream(
            spark, str(tmp_path), SCRAPED_REVIEW_COLUMNS, archive=str(tmp_path / "done")
        )
