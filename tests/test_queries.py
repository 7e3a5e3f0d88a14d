"""Test every query with an exact result against a SQL or page-by-page Python reference implementation."""

from functools import partial

import pytest

from productlake.operators.records import MAX_INLINE_SYMBOLS
from productlake.plans import SQL_FOLDER, all_queries, load_duckdb_sql
from productlake.session import TASK_ROWS_SETTING
from tests.support import one_by_one
from tests.support.compare import (
    assert_rows_equal,
    run_duckdb,
    settings,
    started_together,
)
from tests.support.made_up import ShopDataGenerator

QUERIES = all_queries()
QUERIES_WITH_SQL_REFERENCE = sorted(
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").is_file()
)
QUERIES_WITH_PYTHON_REFERENCE = sorted(
    name for name in QUERIES if hasattr(one_by_one.ReferenceShop, name)
)
LARGE_GROUP_QUERIES = """
    assemble_scraped_products assemble_stored_products price_history
    backfill_review_visits catalog_chain_ends catalog_listing_changes crawl_reach paginate_reviews_newest
    price_at_review_time price_history_pages price_outliers price_periods scrape_site_load stream_new_reviews
    stream_price_changes verify_discounts walk_catalogs convert_prices_to_dollars plan_product_revisits
    plan_language_requests
""".split()
KEY_LOOKUP_QUERIES = """
    scrape_item_load stream_attach_reviews stream_latest_prices stream_new_reviews stream_price_changes
    marks_after_edits stream_crawl_health
""".split()


def check(spark, name, folder):
    result = QUERIES[name](spark, folder)
    if name in QUERIES_WITH_SQL_REFERENCE:
        columns, expected = run_duckdb(folder, load_duckdb_sql(name))
        assert result.columns == columns
    else:
        expected = list(getattr(one_by_one.shop(folder), name)())
    assert (
        expected
    ), "This data gives the query no rows, so comparing them would prove nothing."
    assert_rows_equal(result, expected)


def check_empty(spark, name, folder):
    rows = QUERIES[name](spark, folder).collect()
    assert len(rows) == {"load_scraped_records": 7, "create_and_import_store": 8}.get(
        name, 0
    )
    assert all(row[1:] == (0, 0) for row in rows)


@pytest.fixture(scope="class")
def results(spark, request):
    with started_together(request, partial(check, spark)) as futures:
        yield futures


@pytest.fixture(scope="class")
def results_of_empty_tables(spark, request):
    with started_together(request, partial(check_empty, spark)) as futures:
        yield futures


@pytest.fixture(scope="class")
def results_with_tiny_tasks(spark, request):
    with settings(spark, {TASK_ROWS_SETTING: 11}), started_together(
        request, partial(check, spark)
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def results_with_large_tables(spark, request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("productlake.sources.store.LARGE_TABLE_BYTES", -1)
        with started_together(request, partial(check, spark)) as futures:
            yield futures


@pytest.mark.parametrize(
    "name", QUERIES_WITH_SQL_REFERENCE + QUERIES_WITH_PYTHON_REFERENCE
)
@pytest.mark.parametrize("shop", ["messy_shop", "sample_shop"])
class TestExactQueries:
    def test_result(self, results, request, shop, name):
        results[request.node.name].result()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("shop", ["empty_shop"])
class TestEmptyTables:
    def test_no_rows_or_only_zero_counts(
        self, results_of_empty_tables, request, shop, name
    ):
        results_of_empty_tables[request.node.name].result()


@pytest.mark.parametrize("name", LARGE_GROUP_QUERIES)
@pytest.mark.parametrize("shop", ["messy_shop"])
class TestGroupsTooLargeForATask:
    def test_result(self, results_with_tiny_tasks, request, shop, name):
        results_with_tiny_tasks[request.node.name].result()


@pytest.mark.parametrize("name", KEY_LOOKUP_QUERIES)
@pytest.mark.parametrize("shop", ["messy_shop"])
class TestSmallBatchesForLargeTables:
    def test_result(self, results_with_large_tables, request, shop, name):
        results_with_large_tables[request.node.name].result()


def test_category_overlap_handles_products_in_many_categories(spark, build_shop):
    product_categories = [
        (item_id, f"c_{n}")
        for item_id, count in (("pp_1", 150), ("pp_2", 65), ("pp_3", 65), ("pp_4", 1))
        for n in range(count)
    ]
    check(spark, "category_overlap", build_shop(product_categories=product_categories))


@pytest.mark.parametrize("budget", [0, 1, 40, 299, None])
def test_pending_reviews_returns_lowest_ids_within_budget(spark, messy_shop, budget):
    _, pending = run_duckdb(messy_shop, load_duckdb_sql("pending_reviews"))
    assert_rows_equal(
        QUERIES["pending_reviews"](spark, messy_shop, budget), sorted(pending)[:budget]
    )


def test_append_prices_handles_symbol_table_too_large_to_inline(spark, build_shop):
    tables = ShopDataGenerator(2).tables()
    tables["currency_symbols"] += [
        (f"coin {n}", f"C{n}") for n in range(MAX_INLINE_SYMBOLS)
    ]
    check(spark, "append_prices", build_shop(**tables))
