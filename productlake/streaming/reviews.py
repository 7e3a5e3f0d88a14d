"""Streaming jobs on reviews: incremental ingestion, edit tracking, joining to products, and language tagging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from productlake.jobs.corrections import REVIEW_EDITS, update_review_values
from productlake.jobs.enrich import DEFERRED_REVIEWS, tag_reviews
from productlake.jobs.load import Load
from productlake.operators.increments import (
    IS_FRESH,
    SITE_REVIEW_KEY,
    marks,
    with_running_watermark,
)
from productlake.operators.keyed import last_per_key, lookup_join, union_all
from productlake.operators.languages import LanguageDetector, untagged
from productlake.operators.records import build_review_rows, validate_reviews
from productlake.operators.reviews import VERSION_COLUMNS, resolve_versioned_values
from productlake.session import cached, run_in_parallel
from productlake.sources.feeds import SCRAPED_REVIEW_COLUMNS, repartition_small_scan
from productlake.sources.files import Scratch
from productlake.sources.marks import PRODUCT_WATERMARKS
from productlake.sources.store import Store
from productlake.sources.tables import (
    QUARANTINED_RECORDS,
    REVIEW_LANGUAGES,
    REVIEWS,
    Table,
)
from productlake.streaming.batches import (
    keep_all,
    retain_latest_versions,
    keep_marks,
    seed_table_once,
    start_job,
    is_written_by_job,
)

NEW_REVIEWS_JOB = "new_reviews"
LANGUAGE_TAGGING_JOB = "language_tagging"

# A product's watermark is the maximum across all batches.
REVIEW_WATERMARKS = Table(
    "review_marks",
    dict(item_id="string", mark="timestamp_ntz", batch_no="bigint"),
    key=("batch_no", "item_id"),
    bucket_by=("item_id",),
)

# Tracks the source record of each field of a site review. The row with the highest batch_no is current.
VALUE_VERSIONS = Table(
    "review_value_versions",
    dict(
        item_id="string",
        user_id="bigint",
        **dict.fromkeys(
            VERSION_COLUMNS.values(),
            "struct<scraped_at:timestamp_ntz,record_id:bigint>",
        ),
        batch_no="bigint",
    ),
    key=("batch_no", *SITE_REVIEW_KEY),
    bucket_by=("user_id", "item_id"),
)

_VISIT = ("scrape_id",)
_RECORD = ("scrape_id", "record_id")
VISITS = Table(
    "visits",
    dict(scrape_id="bigint", item_id="string", item_name="string"),
    _VISIT,
    bucket_by=_VISIT,
)
EARLY_REVIEWS = Table(
    "early_reviews", SCRAPED_REVIEW_COLUMNS, _RECORD, bucket_by=_VISIT
)
ATTACHED_REVIEWS = Table(
    "attached_reviews",
    dict(SCRAPED_REVIEW_COLUMNS, item_name="string"),
    _RECORD,
    bucket_by=_VISIT,
)
UNATTACHED_REVIEWS = Table(
    "unattached_reviews", SCRAPED_REVIEW_COLUMNS, key=("load_id", "record_id")
)


def start_new_reviews(
    records: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append reviews newer than their product's watermark. Expects records in event-time order.

    Watermarks are seeded from the stored reviews when the job first starts. They advance with every scrape, even
    within a micro-batch, so the result does not depend on batch boundaries. Spark's built-in watermark cannot do
    this because it is global rather than per key. The store's own watermarks also apply, so a review inserted by
    a batch load while the job was stopped is not inserted again.
    """
    has_store_watermarks = store.marks.are_kept()
    seed_table_once(
        store,
        REVIEW_WATERMARKS,
        (
            store.marks.read
            if has_store_watermarks
            else lambda: marks(store.read(REVIEWS))
        ),
    )

    def write_batch(batch_df: DataFrame, load_id: str, batch_no: int) -> None:
        with cached(batch_df):
            validated = validate_reviews(batch_df)
            valid_df = validated.accepted()

            def append_new_reviews() -> None:
                item_ids = valid_df.select("item_id")
                job_watermarks = store.read(REVIEW_WATERMARKS, needed=item_ids).filter(
                    f"batch_no < {batch_no}"
                )
                store_watermarks = (
                    [store.marks.read(item_ids, apart_from=load_id)]
                    if has_store_watermarks
                    else []
                )
                watermarks = (
                    union_all([job_watermarks, *store_watermarks])
                    .groupBy("item_id")
                    .agg(F.expr("max(mark) AS mark"))
                )
                new_reviews = build_review_rows(
                    with_running_watermark(valid_df, watermarks, "scraped_at").filter(
                        IS_FRESH
                    )
                )
                store.insert_numbered(
                    REVIEWS,
                    new_reviews,
                    load_id,
                    SITE_REVIEW_KEY,
                    among=is_written_by_job(NEW_REVIEWS_JOB),
                )

            run_in_parallel(
                store.spark,
                append_new_reviews,
                lambda: store.insert(
                    REVIEW_WATERMARKS,
                    marks(valid_df).selectExpr("*", f"{batch_no}L AS batch_no"),
                    load_id,
                ),
                lambda: Load(store, load_id).quarantine(reviews=validated),
            )

    retention_policies = dict.fromkeys([REVIEWS, QUARANTINED_RECORDS], keep_all)
    retention_policies |= {
        REVIEW_WATERMARKS: retain_latest_versions(["item_id"], "mark"),
        PRODUCT_WATERMARKS: keep_marks,
    }
    return start_job(
        records,
        store,
        NEW_REVIEWS_JOB,
        write_batch,
        retention_policies,
        trigger_interval,
    )


def start_review_edits(
    records: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the title, text, time and rating of stored reviews to their latest scraped values.

    Records may arrive out of order. Each field comes from the latest record that has a value for it, so the final
    values do not depend on late data or batch boundaries. A review's language tags are removed whenever its text
    changes, and its product's watermark tracks changes to its time. A record has no effect if its review is not
    yet stored when it arrives.
    """

    def write_batch(batch_df: DataFrame, load_id: str, batch_no: int) -> None:
        with cached(batch_df), Scratch(store.spark) as scratch:
            versions_df = store.sifted(
                VALUE_VERSIONS, batch_df.select(*SITE_REVIEW_KEY)
            ).filter(f"batch_no < {batch_no}")
            resolved_df = scratch.hold(
                resolve_versioned_values(
                    batch_df, last_per_key(versions_df, SITE_REVIEW_KEY, ["batch_no"])
                )
            )
            run_in_parallel(
                store.spark,
                lambda: update_review_values(store, resolved_df, load_id),
                lambda: store.insert(
                    VALUE_VERSIONS,
                    resolved_df.selectExpr("*", f"{batch_no}L AS batch_no"),
                    load_id,
                ),
            )

    retention_policies = dict.fromkeys(
        [REVIEWS, REVIEW_LANGUAGES, REVIEW_EDITS], keep_all
    )
    retention_policies |= {
        VALUE_VERSIONS: retain_latest_versions(SITE_REVIEW_KEY),
        PRODUCT_WATERMARKS: keep_marks,
    }
    return start_job(
        records,
        store,
        "review_edits",
        write_batch,
        retention_policies,
        trigger_interval,
    )


def start_review_attachment(
    review_records: DataFrame,
    product_records: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each review to its product visit on ``scrape_id``, regardless of which arrives first.

    Either side can be arbitrarily late, so a stream-stream join would have to keep every review in state
    indefinitely. Instead, only reviews that arrive before their visit are buffered in a table.
    """
    visits = product_records.filter("item_id IS NOT NULL").select(*VISITS.columns)

    def write_batch(batch_df: DataFrame, load_id: str, _: int) -> None:
        with cached(batch_df), cached(
            _resolve_batch_scrapes(batch_df, store)
        ) as scrapes, Scratch(store.spark) as scratch:
            # This also populates both caches, which the parallel writes below would otherwise compute concurrently.
            unmatched_scrape_ids = scratch.hold(
                scrapes.filter("NOT is_visited").select("scrape_id")
            )
            reviews = batch_df.filter("record_id IS NOT NULL").select(
                *SCRAPED_REVIEW_COLUMNS
            )
            all_visits = scrapes.filter("is_visited").select(*VISITS.columns)
            new_visits = scrapes.filter("is_delivered").select(*VISITS.columns)
            batch_visits = batch_df.filter("record_id IS NULL").select(*VISITS.columns)
            visits_to_insert = lookup_join(
                batch_visits,
                scrapes.filter("is_stored").select("scrape_id"),
                _VISIT,
                "left_anti",
            )
            buffered_reviews = store.read(
                EARLY_REVIEWS, needed=new_visits.select("scrape_id")
            )
            attached_reviews = union_all(
                [
                    _attach_to_visits(reviews, all_visits),
                    _attach_to_visits(buffered_reviews, new_visits),
                ]
            )
            early_reviews = union_all(
                [
                    lookup_join(reviews, unmatched_scrape_ids, _VISIT, "left_semi"),
                    reviews.filter("scrape_id IS NULL"),
                ]
            )
            run_in_parallel(
                store.spark,
                lambda: store.insert(
                    VISITS, visits_to_insert.distinct(), load_id, among="false"
                ),
                lambda: store.insert(
                    ATTACHED_REVIEWS,
                    attached_reviews.dropDuplicates(["record_id"]),
                    load_id,
                ),
                lambda: store.insert(EARLY_REVIEWS, early_reviews.distinct(), load_id),
            )

    retention_policies = {
        VISITS: keep_all,
        ATTACHED_REVIEWS: keep_all,
        EARLY_REVIEWS: lambda _, df: _filter_unattached(store, df),
    }
    return start_job(
        union_all([review_records, visits]),
        store,
        "attach_reviews",
        write_batch,
        retention_policies,
        trigger_interval,
    )


def _resolve_batch_scrapes(batch_df: DataFrame, store: Store) -> DataFrame:
    """Return one row per scrape in the batch, with its product if the visit is already stored or in the batch."""
    product_expr = "struct(item_id, item_name)"
    batch_scrapes = batch_df.selectExpr(
        "scrape_id",
        "true AS in_batch",
        f"IF(record_id IS NULL, {product_expr}, NULL) AS delivered",
    )
    stored_visits = store.read(VISITS, needed=batch_df.select("scrape_id")).selectExpr(
        "scrape_id", f"{product_expr} AS stored"
    )
    scrapes = (
        union_all([batch_scrapes, stored_visits])
        .groupBy("scrape_id")
        .agg(*(F.max(name).alias(name) for name in ("in_batch", "delivered", "stored")))
        .filter("in_batch")
        .withColumn("visit", F.coalesce("stored", "delivered"))
    )
    return scrapes.selectExpr(
        "scrape_id",
        "visit.*",
        "visit IS NOT NULL AS is_visited",
        "delivered IS NOT NULL AS is_delivered",
        "stored IS NOT NULL AS is_stored",
    )


def _filter_unattached(store: Store, reviews: DataFrame) -> DataFrame:
    return reviews.join(
        store.read(ATTACHED_REVIEWS, needed=reviews.select(*_VISIT)),
        list(_RECORD),
        "left_anti",
    )


def _attach_to_visits(reviews: DataFrame, visits: DataFrame) -> DataFrame:
    return lookup_join(reviews.drop("item_id"), visits, ["scrape_id"], "inner")


def report_unattached_reviews(store: Store, report_id: str) -> DataFrame:
    """Write and return the reviews that still have no matching visit."""
    unmatched_df = lookup_join(
        store.read(EARLY_REVIEWS),
        store.read(VISITS).select("scrape_id"),
        ["scrape_id"],
        "left_anti",
    )
    store.insert(UNATTACHED_REVIEWS, unmatched_df, report_id)
    return store.added_by(UNATTACHED_REVIEWS, report_id)


def start_language_tagging(
    reviews: DataFrame,
    store: Store,
    detector: LanguageDetector,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one language tag per untagged incoming review, deferring reviews that the detector rejects."""

    def write_batch(batch_df: DataFrame, load_id: str, _: int) -> None:
        existing_tags = store.apart_from(
            REVIEW_LANGUAGES, load_id, needed=batch_df.select("review_id")
        )
        untagged_df = untagged(
            repartition_small_scan(batch_df, "review_id"), existing_tags
        )
        tag_reviews(
            store,
            untagged_df.groupBy("review_id").agg(
                F.expr("max(review_text) AS review_text")
            ),
            detector,
            load_id,
        )

    excerpts = detector.reading.shorten(reviews.select("review_id", "review_text"))
    retention_policies = dict.fromkeys([REVIEW_LANGUAGES, DEFERRED_REVIEWS], keep_all)
    return start_job(
        excerpts,
        store,
        LANGUAGE_TAGGING_JOB,
        write_batch,
        retention_policies,
        trigger_interval,
    )
