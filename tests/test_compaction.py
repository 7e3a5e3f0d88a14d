"""Tests for compaction, bucketing, row updates and deletes, and bounded read cost across streaming micro-batches."""

import re
import shutil
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from productlake.jobs import upkeep
from productlake.jobs.load import Load
from productlake.operators.records import validate_prices, validate_reviews
from productlake.plans.loads import compact_store
from productlake.sources import store as store_module
from productlake.sources.feeds import SCRAPED_REVIEW_COLUMNS, Dataset, read_stream
from productlake.sources.folders import BUCKET_BYTES_SETTING, TableFolder
from productlake.sources.store import Store
from productlake.sources.tables import PRICES, PRODUCTS, REVIEWS
from productlake.streaming import reviews
from productlake.streaming.batches import TIDY_EVERY
from tests.support.compare import (
    assert_rows_equal,
    contents,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture
def data(spark, messy_shop):
    return Dataset(spark, messy_shop)


def products(spark, ids_sql, name="first"):
    return spark.sql(
        f"SELECT 'pp_' || col AS item_id, '{name}' AS item_name FROM explode(array({ids_sql}))"
    )


def test_reads_are_consistent_before_during_and_after_compaction(spark, data, tmp_path):
    store = Store.working_copy(data, tmp_path)
    tables = (PRICES, REVIEWS)

    def run_load():
        Load(store, "a").add_prices(
            validate_prices(data.scraped_products, data.currency_symbols, data.products)
        )
        Load(store, "a").add_reviews(validate_reviews(data.scraped_reviews))

    def assert_unchanged():
        for table in tables:
            assert_rows_equal(
                Store.working_copy(data, tmp_path).read(table), expected[table]
            )

    run_load()
    expected = {table: collect_rows(store.read(table)) for table in tables}
    snapshot_df = store.read(REVIEWS)
    for table in tables:
        store.begin_compaction(table)
    assert_unchanged()
    obsolete_paths = upkeep.compact_tables(Store.working_copy(data, tmp_path), tables)
    assert len(obsolete_paths) == 4 and store.folder(REVIEWS).path not in obsolete_paths
    assert_unchanged()
    assert_rows_equal(snapshot_df, expected[REVIEWS])
    files_before = contents(tmp_path)
    upkeep.compact_tables(store, tables)
    run_load()
    assert contents(tmp_path) == files_before


def test_interrupted_compaction_writes_once_and_initial_load_skips_id_scan(
    spark, build_shop, tmp_path, monkeypatch
):
    ts, scans = datetime(2024, 7, 1), []
    dirty_rows = [dict(review_id=1, item_id="pp_1", post_timestamp=ts)] * 2 + [
        dict(review_id=2),
        dict(item_id="pp_1"),
    ]
    monkeypatch.setattr(store_module, "_highest_id", lambda *_: scans.append(1) or 0)
    stats_df = compact_store(spark, build_shop(reviews=dirty_rows), str(tmp_path))
    assert_rows_equal(
        stats_df, [("reviews", "pp_1", 3, 1, 1, ts), ("reviews", None, 1, 2, 2, None)]
    )
    assert (
        len(list(tmp_path.glob("reviews.*")))
        == len(list(tmp_path.glob("prices.*")))
        == 1
    )
    assert not scans


@pytest.mark.parametrize("change", ["load", "edit", "layer", "deletion", "fold"])
def test_restarted_compaction_does_not_reuse_stale_files(spark, tmp_path, change):
    store = Store(spark, tmp_path)
    expected = {"pp_1": "first"}
    store.insert(PRODUCTS, products(spark, "1"), "a")
    stale_folder = store.prepare_compaction(PRODUCTS).new
    if change == "load":
        store.insert(PRODUCTS, products(spark, "2"), "b")
        expected["pp_2"] = "first"
    elif change == "edit":
        store.replace(PRODUCTS, products(spark, "1", "second"))
        expected["pp_1"] = "second"
    elif change == "layer":
        store.set_aside(PRODUCTS)
    elif change == "deletion":
        shutil.rmtree(tmp_path / Path(stale_folder.path).name)
    Store(spark, tmp_path).compact(
        PRODUCTS, *([lambda df: df] if change == "fold" else [])
    )
    assert (
        store.folder(PRODUCTS).path != stale_folder.path
        and store.folder(PRODUCTS).below is None
    )
    assert_rows_equal(
        store.read(PRODUCTS).select("item_id", "item_name"), list(expected.items())
    )


@pytest.mark.parametrize("fails", [False, True])
def test_generated_ids_exceed_imported_ids_even_if_first_insert_failed(
    spark, tmp_path, crash, fails
):
    store = Store(spark, tmp_path)
    df = spark.range(1, 41).selectExpr("id * 100000 AS review_id", "'x' AS item_id")
    with crash(REVIEWS) if fails else nullcontext():
        store.insert(REVIEWS, df, "import")
    store.insert_numbered(REVIEWS, products(spark, "1"), "a", ["item_id"])
    store.insert(REVIEWS, df, "import")
    assert (
        store.added_by(REVIEWS, "a").first().review_id > 4_000_000
        and store.read(REVIEWS).count() == 41
    )


def test_write_during_compaction_is_not_lost(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.insert(PRODUCTS, products(spark, "1"), "a")
    compaction = store.begin_compaction(PRODUCTS)
    store.insert(PRODUCTS, products(spark, "2"), "b")
    with pytest.raises(RuntimeError, match="written to during"):
        store.finish_compaction(compaction)
    assert store.read(PRODUCTS).count() == 2


def test_all_readers_see_updates_deletes_and_new_generations(spark, tmp_path):
    store = Store(spark, tmp_path, namespace="amended_store")
    store.insert(PRODUCTS, products(spark, "1, 2, 3"), "a")
    for name in ("second", "third"):
        store.replace(PRODUCTS, products(spark, "2", name))
    store.remove(PRODUCTS, products(spark, "3"))
    for _ in range(2):
        for df in (
            store.read(PRODUCTS),
            Dataset(spark, tmp_path).products,
            spark.table("amended_store.products"),
        ):
            assert_rows_equal(
                df.select("item_id", "item_name"),
                [("pp_1", "first"), ("pp_2", "third")],
            )
        store.compact(PRODUCTS)
    assert (
        not store.folder(PRODUCTS).is_amended()
        and len(store.read(PRODUCTS).inputFiles()) == 1
    )


def test_read_by_key_prunes_buckets(spark, data, tmp_path):
    store = Store.working_copy(data, tmp_path)
    store.insert(PRODUCTS, products(spark, "100"), "a")
    with settings(spark, {BUCKET_BYTES_SETTING: 100}):
        store.compact(PRODUCTS)
    pruned_df = store.read(PRODUCTS, needed=products(spark, "3").select("item_id"))
    assert (
        len(pruned_df.inputFiles()) == 1 < 10 < len(store.read(PRODUCTS).inputFiles())
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*key_bucket", get_physical_plan(pruned_df)
    )
    assert ("pp_3",) in collect_rows(pruned_df.select("item_id"))
    assert store.read(
        PRODUCTS, needed=products(spark, "3").select("item_id").limit(0)
    ).isEmpty()
    store.insert(PRODUCTS, products(spark, "3, 100, 101"), "b")
    assert_rows_equal(
        store.written(PRODUCTS).select("item_id", "load_id"),
        [("pp_100", "a"), ("pp_101", "b")],
    )


def test_table_size_includes_base_data(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "LARGE_TABLE_BYTES", 1_000)
    filtered_df = Store.working_copy(data, tmp_path).read(
        REVIEWS, needed=products(spark, "3").select("item_id")
    )
    assert set(collect_rows(filtered_df.select("item_id"))) == {("pp_3",)}


def test_new_rows_under_reused_load_id_get_unique_ids(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.insert_numbered(REVIEWS, products(spark, "1, 2"), "a", ["item_id"])
    store.insert(
        REVIEWS, products(spark, "9").selectExpr("*", "1000000L AS review_id"), "import"
    )
    store.insert_numbered(REVIEWS, products(spark, "1, 2, 3"), "a", ["item_id"])
    review_ids = dict(collect_rows(store.read(REVIEWS).select("item_id", "review_id")))
    assert (
        store.read(REVIEWS).count() == len(set(review_ids.values())) == 4
        and review_ids["pp_3"] > 1_000_000
    )


def test_files_read_per_batch_stay_bounded_over_twenty_batches(
    spark, sample_shop, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    input_dir = tmp_path / "inbox"
    files_read = []
    scans = []
    schema = pq.read_schema(f"{sample_shop}/scraped_reviews.parquet")
    original_read = TableFolder.read
    original_highest_id = store_module._highest_id

    def spy_read(folder, *args, **kwargs):
        df = original_read(folder, *args, **kwargs)
        files_read[-1].update(df.inputFiles())
        return df

    monkeypatch.setattr(TableFolder, "read", spy_read)
    monkeypatch.setattr(
        store_module,
        "_highest_id",
        lambda *args: scans.append(1) or original_highest_id(*args),
    )
    input_dir.mkdir()
    with settings(spark, {BUCKET_BYTES_SETTING: 2_000}):
        for batch in range(20):
            ts = datetime(2024, 7, 1) + timedelta(days=batch)
            record = dict(
                record_id=batch,
                item_id=f"pp_{batch % 5}",
                user_id=batch,
                scraped_at=ts,
                post_timestamp=ts,
            )
            pq.write_table(
                pa.Table.from_pylist([record], schema), input_dir / f"{batch}.parquet"
            )
            files_read.append(set())
            reviews.start_new_reviews(
                read_stream(spark, str(input_dir), SCRAPED_REVIEW_COLUMNS), store
            ).awaitTermination()
    # Without compaction, the last batch would read 38 files.
    file_counts = [len(paths) for paths in files_read]
    assert (
        max(file_counts[9:])
        <= max(file_counts[:9])
        <= 2 * (store_module.MAX_EXTRA_FILES + TIDY_EVERY)
    )
    assert all(
        "key_bucket=" in Path(path).parent.name
        for path in files_read[-1]
        if "/review" in path
    )
    assert len(scans) == 1
    assert_rows_equal(
        store.read(REVIEWS).select("user_id"), [(batch,) for batch in range(20)]
    )
    assert store.read(reviews.REVIEW_WATERMARKS).count() < 20
