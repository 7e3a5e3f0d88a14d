"""Test the table store and the shared checkpoint directory."""

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from productlake.sources import files
from productlake.sources.feeds import MissingColumnsError, read_pages
from productlake.sources.store import Store
from productlake.sources.tables import MAIN_CATEGORIES, PRICES, STORE_TABLES
from tests.support.compare import assert_rows_equal, collect_rows


def categories(spark, *rows):
    return spark.createDataFrame(rows, "category_id string, category_name string")


def test_insert_keeps_existing_rows_and_reads_are_snapshots(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.insert(MAIN_CATEGORIES, categories(spark, ("c_1", "first")), "a")
    snapshot = store.read(MAIN_CATEGORIES)
    store.insert(
        MAIN_CATEGORIES, categories(spark, ("c_1", "second"), ("c_2", "new")), "b"
    )
    assert_rows_equal(snapshot, [("c_1", "first", None, None, "a")])
    assert_rows_equal(
        store.read(MAIN_CATEGORIES),
        [("c_1", "first", None, None, "a"), ("c_2", "new", None, None, "b")],
    )


def test_stale_task_output_from_killed_write_is_not_committed(spark, tmp_path):
    df = categories(spark, ("c_1", "once"))
    Store(spark, tmp_path / "killed").insert(MAIN_CATEGORIES, df, "a")
    shutil.copytree(
        tmp_path / "killed/main_categories",
        tmp_path / "store/main_categories/_temporary/0/task_1_0001_m_000000",
    )
    store = Store(spark, tmp_path / "store")
    store.insert(MAIN_CATEGORIES, df, "a")
    assert store.read(MAIN_CATEGORIES).count() == 1


def test_tables_are_registered_in_catalog_with_declared_schema(spark, tmp_path):
    store = Store(spark, tmp_path / "it's a store", namespace="named_store")
    store.create(*STORE_TABLES)
    assert {table.name for table in spark.catalog.listTables("named_store")} == {
        table.name for table in STORE_TABLES
    }
    assert spark.table("named_store.prices").dtypes == store.read(PRICES).dtypes
    assert spark.table("named_store.prices").isEmpty()
    price_df = spark.createDataFrame(
        [("pp_1", 2.5, datetime(2024, 7, 31, 23))],
        "item_id string, price double, scrape_timestamp timestamp_ntz",
    )
    store.insert_numbered(PRICES, price_df, "a", identity=["item_id"])
    assert_rows_equal(
        spark.sql("SELECT price, scrape_month FROM named_store.prices"),
        [(2.5, date(2024, 7, 1))],
    )
    with pytest.raises(ValueError, match="belongs to another folder"):
        Store(spark, tmp_path / "elsewhere", namespace="named_store").create(PRICES)


def test_missing_column_error_includes_column_name(spark, sample_shop, tmp_path):
    read_pages(spark, f"{sample_shop}/shop_pages.parquet").drop("html").write.parquet(
        str(tmp_path / "pages")
    )
    with pytest.raises(MissingColumnsError, match="lacks the column.* html;"):
        read_pages(spark, str(tmp_path / "pages"))


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = files.materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with files.Scratch(spark) as scratch:
        assert all(
            str(checkpoint_dir) in path
            for path in scratch.hold(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert sorted(collect_rows(materialized_df)) == [(0,), (1,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
