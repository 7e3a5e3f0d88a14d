"""Tests that small batches limit how much of a large table is broadcast or shuffled, using synthetic rows."""

from productlake.jobs import corrections
from productlake.sources.currencies import default_currency_symbols
from productlake.sources.feeds import Dataset
from productlake.sources.replay import FeedReplay, run_replays
from productlake.sources.store import Store
from productlake.sources.tables import PRODUCT_CATEGORIES, PRODUCTS, REVIEWS
from productlake.streaming.pages import build_page_load_report, start_page_load
from tests.support.compare import assert_rows_equal, get_physical_plan, settings


def test_page_stream_does_not_broadcast_large_table_keys(spark, messy_shop, tmp_path):
    store = Store(spark, tmp_path / "store")
    # Padded IDs compress well on disk but expand to 100 MB in memory.
    stored_df = spark.range(100_000).selectExpr(
        "rpad(md5(string(id)), 1000, '0') AS item_id", "'c_1' AS category_id"
    )
    for table in (PRODUCTS, PRODUCT_CATEGORIES):
        store.insert(table, stored_df, "import")
    replay = FeedReplay(
        Dataset(spark, messy_shop).shop_pages,
        "fetch_id",
        tmp_path / "replay",
        deliveries=1,
    )
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "100m"}):
        run_replays(
            lambda fetches: start_page_load(
                fetches, store, default_currency_symbols(spark)
            ),
            replay,
        )
    assert (
        store.read(PRODUCTS).count() - 100_000
        == build_page_load_report(store).count()
        > 0
    )


def test_edits_join_only_affected_stored_reviews(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path)
    join_input_counts = []
    original_edited_reviews = corrections.edited_reviews
    stored_df = spark.range(5_000).selectExpr(
        "id AS review_id", "'pp_1' AS item_id", "id DIV 2 AS user_id"
    )
    store.insert(REVIEWS, stored_df, "import")

    def spy_edited_reviews(reviews_df, updates_df):
        join_input_counts.append(reviews_df.count())
        return original_edited_reviews(reviews_df, updates_df)

    monkeypatch.setattr(corrections, "edited_reviews", spy_edited_reviews)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for text in ("new", "newer"):
            updates_df = REVIEWS.conform(
                stored_df.filter("review_id = 10").selectExpr(
                    "*", f"'{text}' AS review_text"
                )
            )
            corrections.update_review_values(store, updates_df, text)
        assert join_input_counts == [2, 2]
        plan = get_physical_plan(store.sifted(REVIEWS, updates_df.select("user_id")))
    assert plan.rindex("LeftSemi") < plan.rindex("LeftAnti")
    assert_rows_equal(
        store.read(REVIEWS).select("review_id", "review_text").dropna(),
        [(10, "newer"), (11, "newer")],
    )
