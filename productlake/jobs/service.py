"""Jobs for an external language service: plan requests, propagate its tags and audit a detector against its replies."""

from pyspark.sql import DataFrame

from productlake.jobs.enrich import FAILED_REPLIES, DEFERRED_REVIEWS, add_tags
from productlake.operators import questions, replies
from productlake.operators.calibration import audit_certainty_bands
from productlake.operators.keyed import with_exists_flag
from productlake.operators.languages import LanguageDetector, untagged, with_ids
from productlake.operators.questions import DEFAULT_QUOTA
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS, Table

LANGUAGE_REQUESTS = Table(
    "language_requests",
    dict(
        request_no="bigint",
        session_no="bigint",
        review_id="bigint",
        query_text="string",
        reviews="bigint",
        failures="bigint",
    ),
    key=("load_id", "review_id"),
)
CERTAINTY_AUDITS = Table(
    "certainty_audits",
    dict(
        band_from="int",
        reviews="bigint",
        mean_certainty="double",
        percentage_right="double",
        at_least="double",
        at_most="double",
        finding="string",
    ),
    key=("load_id", "band_from"),
)


def share_tags(store: Store, load_id: str) -> DataFrame:
    """Propagate tags to untagged reviews with the same text prefix, and return the added tags.

    Tags added by this load are excluded from the input, so a retry never counts them as votes.
    """
    with Scratch(store.spark) as scratch:
        keyed_reviews = questions.with_query_keys(
            store.read(REVIEWS), store.apart_from(REVIEW_LANGUAGES, load_id)
        )
        add_tags(store, questions.propagate_tags(scratch.hold(keyed_reviews)), load_id)
    return store.added_by(REVIEW_LANGUAGES, load_id).select(
        "review_id", "detected_language", "certainty_percentage"
    )


def plan_requests(
    store: Store, load_id: str, quota: int = DEFAULT_QUOTA, held_back_only: bool = False
) -> DataFrame:
    """Write and return the requests that cover all untagged reviews, or only those deferred by a detector.

    Once the replies are stored, ``share_tags`` propagates them to matching reviews. A completed plan is immutable.
    """

    def write_plan() -> None:
        reviews = store.read(REVIEWS)
        keyed_reviews = questions.with_query_keys(reviews, store.read(REVIEW_LANGUAGES))
        if held_back_only:
            deferred_ids = store.read(DEFERRED_REVIEWS).select("review_id").distinct()
            keyed_reviews = with_exists_flag(
                keyed_reviews, "review_id", deferred_ids, "review_id", "is_held"
            ).filter("is_tagged OR is_held")
        with Scratch(store.spark) as scratch:
            pending_queries = scratch.hold(
                questions.get_pending_queries(
                    scratch.hold(keyed_reviews), store.read(FAILED_REPLIES)
                )
            )
            store.insert(
                LANGUAGE_REQUESTS,
                questions.batch_into_sessions(pending_queries, reviews, quota),
                load_id,
            )

    store.once(f"requests/{load_id}", write_plan)
    return store.added_by(LANGUAGE_REQUESTS, load_id).drop("load_id")


def audit_detector(
    store: Store, detector: LanguageDetector, raw_replies: DataFrame, load_id: str
) -> DataFrame:
    """Write and return the service's agreement rate with a detector per certainty band; see ``audit_certainty_bands``.

    Calibration drifts as the reviews change, and new replies show when to retrain. Only untagged reviews are evaluated,
    since they cannot be in the detector's training data, so run the audit before storing the replies.
    """

    def write_audit() -> None:
        labels = replies.extract_tags(replies.classify_replies(raw_replies))
        labels = labels.selectExpr(
            "review_id", "detected_language AS stored_language"
        ).dropna()
        with Scratch(store.spark) as scratch:
            labels = scratch.hold(labels)
            holdout = scratch.hold(
                untagged(
                    labels, store.read(REVIEW_LANGUAGES, labels.select("review_id"))
                )
            )
            texts = with_ids(
                detector.reading.shorten(store.read(REVIEWS)),
                holdout.select("review_id"),
            )
            store.insert(
                CERTAINTY_AUDITS,
                audit_certainty_bands(
                    detector.detect(texts).join(holdout, "review_id")
                ),
                load_id,
            )

    store.once(f"audits/{load_id}", write_audit)
    return store.added_by(CERTAINTY_AUDITS, load_id).drop("load_id")
