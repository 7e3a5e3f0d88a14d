"""The recurring job: load a delivery of fetched pages, then tag the reviews that have no language tag yet."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.periods import month_start
from productlake.jobs.counts import counted
from productlake.jobs.enrich import enrich, saved_detector
from productlake.jobs.pages import load_pages
from productlake.operators.keyed import lookup_join
from productlake.operators.languages import FULL_TEXT, LanguageDetector
from productlake.operators.reviews import first_tags
from productlake.session import run_in_parallel
from productlake.sources.feeds import repartition_small_scan
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS

DETECTOR_NAME = "whole-texts"


def run_delivery(
    store: Store,
    fetches: DataFrame,
    symbols: DataFrame,
    load_id: str,
    detector: LanguageDetector,
) -> None:
    """Load the item and review pages, tag every untagged review, and record the added and rejected row counts.

    Product watermarks are persisted for the next delivery. Repeating the call resumes an interrupted run, and skips
    parsing if all pages were already loaded. Rerunning a completed delivery is a no-op.
    """

    def load_and_enrich() -> None:
        with counted(store, load_id):
            store.once(
                f"deliveries/{load_id}/loaded",
                partial(load_pages, store, fetches, symbols, load_id),
            )
            enrich(store, load_id, budget=None, detector=detector, allow_untrained=True)

    store.once(f"deliveries/{load_id}/finished", load_and_enrich)


def run_monthly_deliveries(
    store: Store, fetches: DataFrame, symbols: DataFrame, name: str = "pages"
) -> None:
    """Run each calendar month's fetches as a delivery named ``<name>-<first day>``, oldest first.

    The detector is trained once, on the store's existing tags, so it is never trained on its own predictions.
    """

    def list_months() -> list[date]:
        return sorted(
            fetches.select(F.collect_set(month_start("fetched_at"))).first()[0]
        )

    detector, months = run_in_parallel(
        store.spark,
        partial(saved_detector, store, DETECTOR_NAME, FULL_TEXT),
        list_months,
    )
    for month in months:
        start = f"TIMESTAMP_NTZ '{month}'"
        delivery = fetches.filter(
            f"fetched_at >= {start} AND fetched_at < {start} + INTERVAL 1 MONTH"
        )
        run_delivery(
            store,
            repartition_small_scan(delivery, "fetch_id"),
            symbols,
            f"{name}-{month}",
            detector,
        )


def get_monthly_reviews(store: Store, name: str = "pages") -> DataFrame:
    """Return the reviews loaded by ``run_monthly_deliveries``, with their language and the watermark at load time."""
    month = F.when(
        F.startswith("load_id", F.lit(f"{name}-")),
        F.substr("load_id", F.lit(len(name) + 2)),
    )
    reviews = store.read(REVIEWS).withColumn("month_start", month.try_cast("date"))
    latest_per_month = reviews.groupBy("item_id", "month_start").agg(
        F.expr("max(post_timestamp) AS newest")
    )
    prior_months_window = "PARTITION BY item_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    watermarks = latest_per_month.selectExpr(
        "item_id", "month_start", f"max(newest) OVER ({prior_months_window}) AS mark"
    )
    loaded_reviews = reviews.filter("load_id IS NOT NULL").join(
        first_tags(store.written(REVIEW_LANGUAGES)), "review_id", "left"
    )
    return lookup_join(
        loaded_reviews, watermarks, ["item_id", "month_start"], "inner"
    ).select(
        "month_start",
        "item_id",
        "user_id",
        "post_timestamp",
        "mark",
        "detected_language",
    )
