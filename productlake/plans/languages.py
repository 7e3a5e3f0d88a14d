"""Queries that detect, store and validate review languages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.jobs import corrections, discovery, enrich, service
from productlake.jobs.pending import find_pending_in_changed_ranges
from productlake.operators import languages, replies
from productlake.operators.languages import (
    DEFAULT_BUDGET,
    TEXT_PREFIX,
    CASE_SENSITIVE_PREFIX,
    FULL_TEXT,
    LanguageDetector,
)
from productlake.operators.questions import DEFAULT_QUOTA
from productlake.session import run_in_parallel
from productlake.sources.feeds import (
    LABELLED_TEXT_COLUMNS,
    Dataset,
    repartition_small_scan,
)
from productlake.sources.files import Scratch, materialize, make_unique_path
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS


def pending_reviews(
    spark: SparkSession, data_dir: str, budget: int | None = DEFAULT_BUDGET
) -> DataFrame:
    """Return untagged reviews within one run's budget, lowest ids first, with the excerpt to send to the service."""
    data = Dataset(spark, data_dir)
    excerpts = data.reviews.filter(
        languages.within_budget(data.reviews, data.review_languages, budget)
    ).select(
        "review_id",
        TEXT_PREFIX.excerpt().alias("query_text"),
        F.expr(f"(length(review_text) > {TEXT_PREFIX.max_chars}) IS TRUE AS was_cut"),
    )
    return languages.untagged(excerpts, data.review_languages)


def pending_after_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a review feed's edits and return the reviews pending language detection: never tagged, or rewritten.

    Only id ranges where reviews and tags differ are joined. Later searches skip ranges found to be fully tagged.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    corrections.apply_edits(store, data.scraped_reviews, "edits")
    pending = find_pending_in_changed_ranges(
        store,
        store.read(REVIEWS),
        store.read(REVIEW_LANGUAGES),
        "search",
        Scratch(spark),
    )
    pending_with_edits = pending.ids.join(
        store.added_by(corrections.REVIEW_EDITS, "edits"), "review_id", "left"
    )
    return pending_with_edits.selectExpr(
        "review_id", "IF(tags_removed > 0, 'rewritten', 'never_tagged') AS reason"
    )


def enrich_review_languages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: int | None = DEFAULT_BUDGET,
) -> DataFrame:
    """Tag untagged reviews up to the budget in one enrichment run, and return the tags stored by such runs.

    A review with no letters in its text prefix gets ``no_result``, which also counts as a tag.
    """
    store = Store.working_copy(Dataset(spark, data_dir), out_dir)
    enrich.enrich(store, "enrichment", budget, allow_untrained=True)
    return enrich.get_enrichment_outcomes(store, "enrichment")


def resume_language_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Process the backlog of untagged reviews in budgeted runs, and return each tag with the run that stored it."""
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    backlog_size = languages.untagged(data.reviews, data.review_languages).count()
    enrich.process_backlog(
        store, budget=math.ceil(backlog_size / runs), allow_untrained=True
    )
    return enrich.get_backlog_tags(store).select(
        "review_id", "run_no", "detected_language"
    )


def classify_language_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded language service reply with its status and its first result or error code."""
    classified = replies.classify_replies(Dataset(spark, data_dir).language_replies)
    return classified.select(
        "reply_id", "review_id", "status", "language_name", "percentage", "error_code"
    ).distinct()


def enrich_from_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag untagged reviews from their earliest successful reply, and return the tags.

    Replies that follow a quota error in the same session are ignored. Failed replies are logged.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    enrich.store_replies(store, data.language_replies, "replies")
    return store.added_by(REVIEW_LANGUAGES, "replies").selectExpr(
        "review_id",
        "source_id AS reply_id",
        "detected_language",
        "certainty_percentage",
    )


def plan_language_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: int = DEFAULT_QUOTA,
) -> DataFrame:
    """Store the recorded replies and batch the remaining language service requests into quota-sized sessions.

    Reviews with the same text prefix share one request, and need none if the existing tags for that prefix agree.
    """
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    enrich.store_replies(store, data.language_replies, "replies")
    return service.plan_requests(store, "requests", quota)


def share_language_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag untagged reviews by majority vote of tagged reviews with the same text prefix, and return the new tags."""
    return service.share_tags(
        Store.working_copy(Dataset(spark, data_dir), out_dir), "shared"
    )


def build_language_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a character-trigram profile per language on the tagged reviews, save it for later runs, and return it."""
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    labelled_reviews = languages.get_labelled_reviews(
        repartition_small_scan(
            CASE_SENSITIVE_PREFIX.shorten(data.reviews), "review_id"
        ),
        data.review_languages,
    )
    enrich.save_detector(
        store,
        LanguageDetector.train(labelled_reviews, CASE_SENSITIVE_PREFIX),
        "profiles",
    )
    return store.added_by(enrich.LANGUAGE_PROFILES, "profiles").drop("load_id")


def score_review_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each untagged review's language by trigram likelihood, with its score and certainty percentage."""
    data = Dataset(spark, data_dir)
    reviews = repartition_small_scan(
        CASE_SENSITIVE_PREFIX.shorten(data.reviews), "review_id"
    )
    tags = data.review_languages
    detector = LanguageDetector.train(
        languages.get_labelled_reviews(reviews, tags), CASE_SENSITIVE_PREFIX
    )
    return languages.predict_language(
        languages.untagged(reviews, tags), detector.reading.text(), detector.model
    )


def evaluate_language_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the detector on a 20% holdout of tagged reviews, and write the confusion matrix and accuracy tables."""
    data = Dataset(spark, data_dir)
    is_held_out = F.expr("review_id % 5 = 0")
    reviews = repartition_small_scan(TEXT_PREFIX.shorten(data.reviews), "review_id")
    predictions = materialize(
        languages.predict_held_out(reviews, data.review_languages, is_held_out)
    )
    enrich.save_evaluation(Store.working_copy(data, out_dir), predictions, "evaluation")
    return predictions


def calibrate_language_certainty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each tagged review's language, with certainty calibrated to the rate of agreement with stored tags.

    Uses 5-fold cross-validation: each fold is scored by a detector trained and calibrated on the others. Accuracy per
    certainty band is written to a table, and a detector calibrated in the same way is saved as ``calibrated``.
    """
    return enrich.calibrate(
        Store.working_copy(Dataset(spark, data_dir), out_dir), "calibrated"
    )


def audit_language_certainty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a calibrated detector's certainty, per band, against the service's replies for untagged reviews."""
    data = Dataset(spark, data_dir)
    store = Store.working_copy(data, out_dir)
    detector = enrich.get_or_train_calibrated_detector(store, "calibrated")
    return service.audit_detector(store, detector, data.language_replies, "audit")


def detect_review_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every untagged review from its full text, with no budget limit."""
    data = Dataset(spark, data_dir)
    reviews = repartition_small_scan(data.reviews, "review_id")
    tags = data.review_languages
    labelled_reviews = languages.get_labelled_reviews(
        reviews, tags.filter("detected_language IS NOT NULL")
    )
    return LanguageDetector.train(labelled_reviews, FULL_TEXT).detect(
        languages.untagged(reviews, tags)
    )


def suspect_language_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored tags that are likely wrong, each with the language predicted from the review's full text."""
    data = Dataset(spark, data_dir)
    return languages.find_suspect_tags(
        repartition_small_scan(data.reviews, "review_id"), data.review_languages
    )


def redetect_suspect_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace tags that full-text detection clearly contradicts, and return each review's effective tag.

    The effective tag has the lowest id. A replaced tag keeps its id, and its old values are saved to a separate table.
    """
    store = Store.working_copy(Dataset(spark, data_dir), out_dir)
    corrections.redetect_languages(store, "redetection")
    return corrections.build_redetection_report(store, "redetection")


def tag_new_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag all reviews in a store with no tags yet, using a detector trained on the dataset's ``documents`` corpus.

    Each review is classified independently. Its tag has no language if its script is not in the corpus, or if its
    function words and letters indicate a language missing from the corpus (e.g. Portuguese rather than Spanish).
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir or make_unique_path(spark, "store"))
    detector, _ = run_in_parallel(
        spark,
        lambda: enrich.train_from_corpus(
            store, data.read("documents", LABELLED_TEXT_COLUMNS)
        ),
        lambda: store.insert(REVIEWS, data.reviews, "export"),
    )
    enrich.enrich(store, "first-tags", None, detector, allow_untrained=True)
    return store.read(REVIEW_LANGUAGES).select(
        "review_id", "detected_language", "certainty_percentage"
    )


def discover_review_languages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster an untagged store's reviews by language, and tag only the clusters that ``documents`` can label.

    Every review is returned with its ``language_group``. Those in unlabelled clusters are ``unknown`` and stay pending.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir or make_unique_path(spark, "store"))
    store.insert(REVIEWS, data.reviews, "export")
    detector = discovery.get_or_create_group_detector(
        store, "groups", data.read("documents", LABELLED_TEXT_COLUMNS)
    )
    enrich.enrich(store, "first-tags", None, detector, allow_untrained=True)
    outcomes = enrich.get_enrichment_outcomes(store, "first-tags").drop(
        "certainty_percentage"
    )
    return discovery.assign_review_groups(store, detector).join(outcomes, "review_id")
