"""Test which pages the page jobs parse and shuffle, and runs without limits. All pages are synthetic."""

import re
from datetime import datetime

import pytest

from productlake.jobs import pages as page_jobs
from productlake.jobs import scrape
from productlake.operators.keyed import split_by_bloom_filter
from productlake.sources.currencies import default_currency_symbols
from productlake.sources.feeds import Dataset
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import PRODUCTS, QUARANTINED_PAGES, REVIEWS
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
)
from tests.support.lamp_shop import listing, product, review


@pytest.fixture(scope="module")
def fetches(spark, build_shop):
    def build_fetches(*pages):
        rows = [
            (n, 1, url, kind, page_no, datetime(2024, 7, 1), html)
            for n, (url, kind, page_no, html) in enumerate(pages)
        ]
        return Dataset(spark, build_shop(shop_pages=rows)).shop_pages

    return build_fetches


def test_unlimited_catalog_run_loads_all_its_products_and_skips_other_catalogs(
    spark, fetches, tmp_path, monkeypatch
):
    pages = fetches(
        ("/lamps", "catalog", None, listing(range(1, 61), "/gone")),
        ("/gone", "catalog", None, ""),
        ("/drills", "catalog", None, ""),
        ("/pp_98.html", "item", None, ""),
        *((f"/pp_{n}.html", "item", None, product(n)) for n in (*range(1, 61), 99)),
        *(
            (
                f"/pp_{n}.html",
                "review",
                page_no,
                review(n, page_no).replace(f"May {9 - page_no}", "May 1"),
            )
            for n in (1, 99)
            for page_no in range(12)
        ),
    )
    store = Store(spark, tmp_path)
    parsed_urls = set()
    original_parse = scrape.parse_pages

    def parse_spy(df, *kinds):
        parsed_urls.update(
            url
            for url, kind in collect_rows(df.select("url", "page_kind"))
            if kind in kinds
        )
        return original_parse(df, *kinds)

    monkeypatch.setattr(scrape, "parse_pages", parse_spy)
    scrape.scrape_catalog(
        store,
        pages,
        default_currency_symbols(spark),
        "a",
        "/lamps",
        None,
        None,
        sort_newest=False,
    )
    assert (store.read(PRODUCTS).count(), store.read(REVIEWS).count()) == (60, 12)
    assert parsed_urls.isdisjoint(["/pp_98.html", "/pp_99.html"])
    assert_rows_equal(store.read(QUARANTINED_PAGES).select("url"), [("/gone",)])


@pytest.mark.parametrize(
    "kinds, job",
    [
        ("'site', 'catalog'", scrape.load_catalog_runs),
        ("'item'", scrape.load_item_runs),
    ],
)
def test_html_is_not_shuffled_before_parsing(
    spark, messy_shop, tmp_path, monkeypatch, kinds, job
):
    data = Dataset(spark, messy_shop)
    plans = []
    original_parse = scrape.parse_pages
    monkeypatch.setattr(
        scrape,
        "parse_pages",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_parse(df, *args),
    )
    runs = data.crawl_runs.filter(f"run_kind IN ({kinds})")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job(
            Store.working_copy(data, tmp_path),
            runs,
            data.shop_pages,
            data.currency_symbols,
            "a",
        )
    assert len(plans) >= 2
    assert all(
        "html#" in plan and not re.search(r"Exchange\nInput .*html#", plan)
        for plan in plans
    )


def test_html_is_shuffled_only_for_duplicate_or_already_ingested_fetches(
    spark, sample_shop
):
    pages = Dataset(spark, sample_shop).shop_pages
    duplicate_ids = (
        pages.groupBy("fetch_id").count().filter("count > 1").select("fetch_id")
    )
    candidates, non_matches = split_by_bloom_filter(pages, duplicate_ids)
    assert set(collect_rows(candidates.select("fetch_id"))) == set(
        collect_rows(duplicate_ids)
    )
    assert candidates.count() + non_matches.count() == pages.count()
    assert not re.search(r"Exchange\nInput .*html#", get_physical_plan(non_matches))
    with Scratch(spark) as scratch:
        new_fetches = page_jobs.get_new_fetches(
            pages, scratch.hold(pages.filter("fetch_id % 2 = 0"))
        )
        assert not re.search(
            "SortAggregate|InMemoryTableScan", get_physical_plan(new_fetches)
        )
        assert_rows_equal(
            new_fetches.select("fetch_id"),
            set(collect_rows(pages.filter("fetch_id % 2 = 1").select("fetch_id"))),
        )


def test_retry_completes_crashed_ingest(spark, messy_shop, tmp_path, crash):
    store = Store(spark, tmp_path)
    pages = Dataset(spark, messy_shop).shop_pages
    page_jobs.ingest(store, pages.filter("fetch_id % 3 = 0"), "a")
    with crash(page_jobs.QUARANTINED_FETCHES):
        page_jobs.ingest(store, pages, "b")
    page_jobs.ingest(store, pages, "b")
    assert_rows_equal(
        page_jobs.build_ingest_report(store).select("fetch_id"),
        set(collect_rows(pages.select("fetch_id"))),
    )


def test_quarantined_fetch_preserves_invalid_page_kind(spark, fetches, tmp_path):
    store = Store(spark, tmp_path)
    kinds = ["", "a/b=c", "007"]
    page_jobs.ingest(
        store, fetches(*(("/", kind, None, product(1)) for kind in kinds)), "a"
    )
    assert_rows_equal(
        store.read(page_jobs.QUARANTINED_FETCHES).select("page_kind"),
        [(kind,) for kind in kinds],
    )


def test_loads_product_page_reviews_and_flags_products_needing_more(
    spark, fetches, tmp_path
):
    store = Store(spark, tmp_path)
    existing_review = spark.sql(
        "SELECT 1L AS review_id, 'pp_2' AS item_id, 20L AS user_id, TIMESTAMP_NTZ '2024-05-09' AS post_timestamp"
    )
    store.insert(REVIEWS, existing_review, "earlier")
    pages = fetches(
        ("/pp_1.html", "item", None, f"{product(1)}</div>{review(1, 0)}{review(1, 0)}"),
        ("/pp_2.html", "item", None, f"{product(2)}</div>{review(2, 0)}"),
        ("/pp_3.html", "item", None, product(3)),
        ("/pp_4.html", "item", None, review(4, 0)),
    )
    for _ in range(2):
        report = page_jobs.load_pages_with_reviews(
            store, pages, default_currency_symbols(spark), "a"
        )
        assert_rows_equal(
            report,
            [
                (0, "pp_1", 1.0, 2, 1, True),
                (1, "pp_2", 2.0, 1, 0, False),
                (2, "pp_3", 3.0, 0, 0, False),
            ],
        )
        assert_rows_equal(store.read(REVIEWS).select("user_id"), [(10,), (20,)])
    assert_rows_equal(
        store.read(QUARANTINED_PAGES).select("url", "reason"),
        [("/pp_4.html", "no_root")],
    )


@pytest.mark.parametrize("broken, most_parsed", [(30, 100), (120, 400)])
def test_reaches_product_limit_without_parsing_entire_catalog(
    spark, fetches, tmp_path, monkeypatch, broken, most_parsed
):
    pages = fetches(
        *(
            (f"/{n}", "catalog", None, listing(range(n, n + 500), f"/{n + 500}"))
            for n in range(0, 5_000, 500)
        ),
        *(
            (
                f"/pp_{n}.html",
                "item",
                None,
                product(n) if n >= broken else "<h1>503</h1>",
            )
            for n in range(5_000)
        ),
    )
    store = Store(spark, tmp_path)
    parsed_urls = []
    original_parse = scrape.parse_pages

    def parse_spy(df, *kinds):
        parsed_urls.extend(
            collect_rows(df.filter("page_kind = 'item'").select("url"))
            if "item" in kinds
            else []
        )
        return original_parse(df, *kinds)

    monkeypatch.setattr(scrape, "parse_pages", parse_spy)
    scraped = scrape.scrape_catalog(
        store, pages, default_currency_symbols(spark), "a", "/0", 50, sort_newest=False
    )
    assert_rows_equal(
        scraped.select("seq", "item_id"),
        [(n + 1, f"pp_{broken + n}") for n in range(50)],
    )
    assert len(parsed_urls) == len(set(parsed_urls)) == most_parsed
