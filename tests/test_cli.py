"""Tests for the command-line interface, using a synthetic three-product shop."""

import shutil
from datetime import datetime

import pytest

from productlake.cli import main
from productlake.jobs.enrich import get_deferred_reviews
from productlake.operators.languages import untagged
from productlake.plans import all_queries, load_duckdb_sql
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRICES,
    PRODUCTS,
    QUARANTINED_PAGES,
    REVIEW_LANGUAGES,
    REVIEWS,
)
from tests.support.compare import assert_rows_equal, collect_rows, run_duckdb
from tests.support.lamp_shop import listing, product, review


@pytest.fixture(scope="module")
def pages(build_shop):
    fetches = [
        (
            "/",
            "home",
            None,
            "<ul class=headerCate_itemBox><li class=headerCate_item><a href=/lamps title=Lamps>",
        ),
        ("/lamps", "catalog", None, listing([1], "/lamps2")),
        ("/lamps2", "catalog", None, listing([2, 3])),
        ("/new", "catalog", None, listing([3, 2, 1])),
        *((f"/pp_{n}.html", "item", None, product(n)) for n in (1, 2, 3)),
        *(
            (f"/pp_{n}.html", "review", page_no, review(n, page_no))
            for n in (1, 2, 3)
            for page_no in (0, 1)
        ),
    ]
    rows = [
        (n, n, url, kind, page_no, datetime(2024, 7, 1), html)
        for n, (url, kind, page_no, html) in enumerate(fetches)
    ]
    return f"{build_shop(shop_pages=rows)}/shop_pages.parquet"


@pytest.mark.parametrize(
    "command, products, reviews",
    [
        (
            "scrape-site / --load-id a --max-products 2 --review-limit 1",
            [2, 3],
            [20, 30],
        ),
        (
            "scrape-catalog /lamps --load-id a --max-products 2 --sort relevant",
            [1, 2],
            [10, 11, 20, 21],
        ),
        ("scrape-item /pp_2.html --load-id a --no-reviews", [2], []),
        ("load-pages --load-id a", [1, 2, 3], [10, 11, 20, 21, 30, 31]),
        ("stream-pages", [1, 2, 3], [10, 11, 20, 21, 30, 31]),
    ],
)
def test_loads_pages_into_new_store(spark, pages, tmp_path, command, products, reviews):
    main([*command.split(), "--pages", pages, "--store", str(tmp_path)])
    store = Store(spark, tmp_path)
    assert_rows_equal(
        store.read(PRODUCTS).select("item_id", "item_name"),
        [(f"pp_{n}", f"Lamp {n}") for n in products],
    )
    assert_rows_equal(
        store.read(PRICES).select("price", "currency_type"),
        [(float(n), "PLN") for n in products],
    )
    assert_rows_equal(store.read(REVIEWS).select("user_id"), [(n,) for n in reviews])


def test_load_html_infers_page_kind_from_content(spark, tmp_path):
    html_files = {
        "a.html": product(1) + "</div>" + review(1, 0),
        "deeper/b.HTM": product(2),
        "c.html": "<h1>503</h1>",
        "d.txt": product(3),
    }
    (tmp_path / "saved/deeper").mkdir(parents=True)
    for name, html in html_files.items():
        (tmp_path / "saved" / name).write_bytes(
            b"<!-- not UTF-8: \xff -->" + html.encode()
        )
    main(
        [
            "load-html",
            "--html",
            str(tmp_path / "saved"),
            "--store",
            str(tmp_path / "store"),
            "--load-id",
            "a",
        ]
    )
    store = Store(spark, tmp_path / "store")
    assert_rows_equal(
        store.read(PRICES).select("item_id", "currency_type"),
        [("pp_1", "PLN"), ("pp_2", "PLN")],
    )
    assert_rows_equal(store.read(REVIEWS).select("item_id", "user_id"), [("pp_1", 10)])
    assert_rows_equal(
        store.read(QUARANTINED_PAGES).selectExpr("right(url, 6)", "reason"),
        [("c.html", "no_root")],
    )


def test_import_load_and_tag(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    report_path = str(tmp_path / "report")
    store_args = ["--store", str(tmp_path / "store")]
    main(["create-store", *store_args])
    main(
        ["import-store", *store_args, "--data", str(data_dir), "--output", report_path]
    )
    assert_rows_equal(
        spark.read.parquet(report_path),
        run_duckdb(data_dir, load_duckdb_sql("create_and_import_store"))[1],
    )
    main(
        [
            "load-records",
            *store_args,
            "--load-id",
            "records",
            "--products",
            f"{data_dir}/scraped_products.parquet",
        ]
    )
    main(
        [
            "load-replies",
            *store_args,
            "--load-id",
            "replies",
            "--replies",
            f"{data_dir}/language_replies.parquet",
        ]
    )
    main(
        [
            "tag-languages",
            *store_args,
            "--load-id",
            "tags",
            "--max-reviews",
            "25",
            "--whole-texts",
        ]
    )
    store = Store(spark, tmp_path / "store")
    assert not store.added_by(PRICES, "records").isEmpty()
    assert not store.added_by(REVIEW_LANGUAGES, "replies").isEmpty()
    assert store.added_by(REVIEW_LANGUAGES, "tags").count() == 25


def test_compacted_store_reflects_late_arriving_first_seen_and_is_queryable(
    spark, build_shop, tmp_path
):
    input_dir, store_dir, target_dir = (
        tmp_path / name for name in ("inbox", "store", "target")
    )
    input_dir.mkdir()
    for day in (9, 2):
        shop_dir = build_shop(
            shop_pages=[
                (day, 1, "/pp_1.html", "item", None, datetime(2024, 7, day), product(1))
            ]
        )
        shutil.copy(f"{shop_dir}/shop_pages.parquet", input_dir / f"{day}.parquet")
        main(["stream-pages", "--pages", str(input_dir), "--store", str(store_dir)])
    main(["compact-store", "--store", str(store_dir), "--target", str(target_dir)])
    assert_rows_equal(
        Store(spark, target_dir).read(PRODUCTS).select("item_id", "first_seen_at"),
        [("pp_1", datetime(2024, 7, 2))],
    )
    prices = [(datetime(2024, 7, day), 1.0, "PLN", None) for day in (2, 9)]
    documents_df = all_queries()["assemble_stored_products"](spark, str(target_dir))
    assert_rows_equal(
        documents_df, [("pp_1", "Lamp 1", "Lamps", None, "Lamps", ["c_1"], prices, [])]
    )


def test_tag_languages_exits_without_training_data(spark, tmp_path):
    with pytest.raises(SystemExit, match="no tagged reviews"):
        main(["tag-languages", "--store", str(tmp_path), "--load-id", "a"])


def test_lists_and_runs_queries(spark, sample_shop, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "brand_scorecard", "--data", sample_shop])
    assert "mean_price" in capsys.readouterr().out


def test_runs_delivery_and_downstream_jobs(spark, data_root, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    store_args = ["--store", str(tmp_path)]
    main(["import-store", *store_args, "--data", str(data_dir)])
    main(["calibrate-detector", *store_args, "--detector", "calibrated"])
    main(
        [
            "tag-known-languages",
            *store_args,
            "--load-id",
            "known",
            "--detector",
            "careful",
            "--max-reviews",
            "60",
        ]
    )
    delivery_args = ["--pages", f"{data_dir}/shop_pages.parquet"]
    main(
        [
            "run-delivery",
            *store_args,
            *delivery_args,
            "--load-id",
            "a",
            "--detector",
            "careful",
        ]
    )
    main(["convert-prices", *store_args, "--load-id", "a"])
    main(["plan-revisits", *store_args, "--load-id", "a"])
    output = capsys.readouterr().out
    store = Store(spark, tmp_path)
    assert all(
        column in output
        for column in ("percentage_right", "rows_added", "usd_price", "visit_order")
    )
    pending_df = untagged(store.read(REVIEWS), store.read(REVIEW_LANGUAGES)).select(
        "review_id", "review_text"
    )
    assert_rows_equal(get_deferred_reviews(store), collect_rows(pending_df))
