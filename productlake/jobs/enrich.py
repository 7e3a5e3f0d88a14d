"""Tag stored reviews with their language, using a trained detector or a language service's recorded replies."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.text import has_letter
from productlake.jobs.pending import Pending, find_pending_in_changed_ranges
from productlake.operators import calibration, languages, replies
from productlake.operators.calibration import (
    DEFAULT_ABSTENTION_RATE,
    CalibratedDetector,
    Calibration,
    EvidenceModel,
)
from productlake.operators.discovery import GroupDetector
from productlake.operators.function_words import FunctionWords, VotingDetector
from productlake.operators.keyed import union_all
from productlake.operators.languages import (
    DEFAULT_BUDGET,
    TEXT_PREFIX,
    LanguageDetector,
    Reading,
)
from productlake.session import run_in_parallel
from productlake.sources.feeds import repartition_small_scan
from productlake.sources.files import Scratch, materialize
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS, Table

# A detector is saved as profile rows with its name as the load id, plus a SAVED_DETECTORS row as the commit marker.
LANGUAGE_PROFILES = Table(
    "language_profiles",
    dict(
        language_name="string",
        trigram="string",
        occurrences="bigint",
        log_prob="double",
    ),
    key=("load_id", "language_name", "trigram"),
)
SAVED_DETECTORS = Table(
    "saved_detectors",
    dict(
        max_chars="int",
        ignore_case="boolean",
        own_scripts_only="boolean",
        words_only="boolean",
        temperature="double",
        ceiling="double",
        min_familiarity="double",
        of_groups="boolean",
        holds_back="boolean",
    ),
    key=("load_id",),
)
FUNCTION_WORDS = Table(
    "function_words",
    dict(language_name="string", is_learned="boolean", words="array<string>"),
    key=("load_id", "language_name", "is_learned"),
)

# Reviews that matched none of a detector's languages, deferred to a general-purpose language service.
DEFERRED_REVIEWS = Table(
    "held_back_reviews",
    dict(review_id="bigint", review_text="string"),
    key=("load_id", "review_id"),
    bucket_by=("review_id",),
)
CERTAINTY_BANDS = Table(
    "certainty_bands",
    dict(
        band_from="int",
        reviews="bigint",
        mean_certainty="double",
        percentage_right="double",
    ),
    key=("load_id", "band_from"),
)

CONFUSION_MATRIX = Table(
    "detector_confusion",
    dict(stored_language="string", detected_language="string", reviews="bigint"),
    key=("load_id", "stored_language", "detected_language"),
)
DETECTOR_ACCURACY = Table(
    "detector_accuracy",
    dict(stored_language="string", reviews="bigint", accuracy="double"),
    key=("load_id", "stored_language"),
)
FAILED_REPLIES = Table(
    "failed_replies",
    dict(
        reply_id="bigint",
        batch_id="bigint",
        review_id="bigint",
        received_at="timestamp_ntz",
        status="string",
        error_code="int",
        body="string",
    ),
    key=("reply_id",),
)


def save_detector(store: Store, detector: LanguageDetector, name: str) -> None:
    """Persist a detector's language profiles and settings for later runs. An untrained detector is not saved."""
    if detector.model.labels:
        store.insert(LANGUAGE_PROFILES, detector.model.profiles(), name)
        if isinstance(detector, VotingDetector):
            store.insert(FUNCTION_WORDS, detector.words.to_rows(store.spark), name)
        settings = {
            option: F.lit(value) for option, value in detector.settings().items()
        }
        store.insert(
            SAVED_DETECTORS,
            store.spark.range(1, numPartitions=1).withColumns(settings),
            name,
        )


def load_detector(store: Store, name: str = "default") -> LanguageDetector | None:
    """Load the named detector, or return None if it does not exist. It can tag the reviews of any store."""
    settings = store.added_by(SAVED_DETECTORS, name).first()
    if settings is None:
        return None
    profiles = store.added_by(LANGUAGE_PROFILES, name)
    if settings.of_groups:
        return GroupDetector(profiles)
    if settings.temperature is not None:
        calibration_curve = Calibration(settings.temperature, settings.ceiling)
        return CalibratedDetector(
            EvidenceModel(profiles), calibration_curve, settings.min_familiarity
        )
    text_options = Reading(
        settings.max_chars,
        settings.ignore_case,
        bool(settings.own_scripts_only),
        bool(settings.words_only),
    )
    base_detector = LanguageDetector(profiles, text_options)
    if settings.holds_back is None:
        return base_detector
    return VotingDetector(
        base_detector,
        FunctionWords.from_rows(store.added_by(FUNCTION_WORDS, name)),
        settings.holds_back,
    )


def train_from_corpus(
    store: Store,
    corpus: DataFrame,
    name: str = "default",
    reading: Reading = languages.FULL_TEXT_KNOWN_SCRIPTS,
    holds_back: bool = False,
) -> LanguageDetector:
    """Load the named detector, or train it on a ``(text, lang)`` corpus and save it if it does not exist.

    Use this to bootstrap a store that has no tags. A review in a language missing from the corpus gets a tag with
    a null language, or stays pending if ``holds_back`` is set.
    """
    if (detector := load_detector(store, name)) is None:
        detector = VotingDetector.train(
            repartition_small_scan(languages.corpus_to_examples(corpus), "review_text"),
            reading,
            holds_back,
        )
        save_detector(store, detector, name)
    return detector


def saved_detector(
    store: Store, name: str = "default", reading: Reading = TEXT_PREFIX
) -> LanguageDetector:
    """Load the named detector. On first use, train it on the existing tags with the ``reading`` options and save it.

    Later runs reuse the saved detector, so it is never trained on its own predictions. Use a new name to retrain.
    """
    if (detector := load_detector(store, name)) is None:
        reviews = repartition_small_scan(
            reading.shorten(store.read(REVIEWS)), "review_id"
        )
        tags = store.read(REVIEW_LANGUAGES).filter("detected_language IS NOT NULL")
        detector = LanguageDetector.train(
            languages.get_labelled_reviews(reviews, tags), reading
        )
        save_detector(store, detector, name)
    return detector


def get_or_train_calibrated_detector(
    store: Store, name: str, abstention_rate: float | None = None
) -> LanguageDetector:
    """Like ``saved_detector``, but with calibrated certainty scores; see ``CalibratedDetector.train``."""
    if (detector := load_detector(store, name)) is None:
        with Scratch(store.spark) as scratch:
            detector = CalibratedDetector.train(
                _get_training_examples(store, scratch), abstention_rate
            )
        save_detector(store, detector, name)
    elif not isinstance(detector, CalibratedDetector) or detector.refuses != (
        abstention_rate is not None
    ):
        raise ValueError(
            f"The saved detector {name!r} is of another kind; choose a new name."
        )
    return detector


def calibrate(
    store: Store, name: str, num_folds: int = 5, abstention_rate: float | None = None
) -> DataFrame:
    """Save a calibrated detector and write the cross-validated accuracy per certainty band.

    Return the cross-validation detections. No tags are added or changed.
    """

    def run_cross_validation() -> DataFrame:
        with Scratch(store.spark) as scratch:
            detections = materialize(
                calibration.cross_validate(
                    _get_training_examples(store, scratch), num_folds
                )
            )
        store.insert(CERTAINTY_BANDS, calibration.certainty_bands(detections), name)
        return detections

    return run_in_parallel(
        store.spark,
        run_cross_validation,
        lambda: get_or_train_calibrated_detector(store, name, abstention_rate),
    )[0]


def _get_training_examples(store: Store, scratch: Scratch) -> DataFrame:
    reviews = repartition_small_scan(store.read(REVIEWS), "review_id").filter(
        has_letter("review_text")
    )
    return scratch.hold(
        languages.get_labelled_reviews(reviews, store.read(REVIEW_LANGUAGES))
    )


def add_tags(store: Store, tags: DataFrame, load_id: str) -> None:
    """Append tags, skipping reviews that are already tagged."""
    store.insert_numbered(REVIEW_LANGUAGES, tags, load_id, identity=["review_id"])


def tag_reviews(
    store: Store, reviews: DataFrame, detector: LanguageDetector, load_id: str
) -> None:
    """Append a tag for each review, deferring those on which the detector abstains."""
    if not detector.refuses:
        add_tags(store, detector.detect(reviews), load_id)
        return
    deferred_text = F.when(
        F.isnull("detected_language") & has_letter("review_text"), F.col("review_text")
    )
    with Scratch(store.spark) as scratch:
        detections = scratch.hold(
            detector.detect(reviews, "review_text").withColumn(
                "review_text", deferred_text
            )
        )
        run_in_parallel(
            store.spark,
            lambda: add_tags(store, detections.filter("review_text IS NULL"), load_id),
            lambda: store.insert(
                DEFERRED_REVIEWS, detections.filter("review_text IS NOT NULL"), load_id
            ),
        )


def enrich(
    store: Store,
    load_id: str,
    budget: int | None = DEFAULT_BUDGET,
    detector: str | LanguageDetector = "default",
    allow_untrained: bool = False,
    retry_held_back: bool = False,
) -> bool:
    """Tag up to ``budget`` untagged reviews, lowest ids first. Return False if none were pending.

    ``detector`` is an instance or the name of a saved detector. Batch selection ignores this load's own writes, so a
    retry completes the same reviews and never spends the budget twice. Selection uses ids only. New reviews have the
    highest ids, so texts from earlier loads are not read, and in a large store their ids are not shuffled.

    A review whose language cannot be determined gets a tag with a null language, so later runs do not select it again.
    Without training data every review would be tagged that way, so that case requires ``allow_untrained``.
    Reviews deferred by other runs are skipped; set ``retry_held_back`` to reprocess them with a better detector.
    """
    processed_tables = (
        [REVIEW_LANGUAGES] if retry_held_back else [REVIEW_LANGUAGES, DEFERRED_REVIEWS]
    )
    reviews = store.read(REVIEWS)
    processed_ids = union_all(
        store.apart_from(table, load_id).select("review_id")
        for table in processed_tables
    )

    def find_pending(scratch: Scratch) -> Pending:
        if store.is_large(REVIEWS):
            return find_pending_in_changed_ranges(
                store, reviews, processed_ids, load_id, scratch
            ).first(budget)
        return Pending.among(reviews, processed_ids, scratch).first(budget)

    def resolve_detector() -> LanguageDetector:
        return (
            saved_detector(store, detector) if isinstance(detector, str) else detector
        )

    with Scratch(store.spark) as scratch:
        pending, resolved_detector = run_in_parallel(
            store.spark, lambda: find_pending(scratch), resolve_detector
        )
        if not pending.size:
            return False
        if not (resolved_detector.model.labels or allow_untrained):
            raise ValueError("The store has no tagged reviews to learn from.")
        reviews_in_range = resolved_detector.reading.shorten(
            reviews.filter(F.col("review_id").between(pending.lowest, pending.highest))
        )
        tag_reviews(
            store,
            languages.with_ids(
                repartition_small_scan(reviews_in_range, "review_id"), pending.ids
            ),
            resolved_detector,
            load_id,
        )
    return True


def tag_known_languages(
    store: Store,
    load_id: str,
    budget: int | None = None,
    name: str = "known-languages",
    abstention_rate: float = DEFAULT_ABSTENTION_RATE,
    retry_held_back: bool = False,
) -> None:
    """Run ``enrich`` with a detector trained on the store's tags, deferring reviews in languages it has not seen."""
    detector = get_or_train_calibrated_detector(store, name, abstention_rate)
    enrich(
        store,
        load_id,
        budget,
        detector,
        allow_untrained=True,
        retry_held_back=retry_held_back,
    )


def get_enrichment_outcomes(store: Store, load_id: str) -> DataFrame:
    """Return the reviews that a run processed, with status ``ok``, ``no_result`` or ``unknown`` (deferred)."""
    tagged = store.added_by(REVIEW_LANGUAGES, load_id).selectExpr(
        "review_id",
        "IF(detected_language IS NULL, 'no_result', 'ok') AS status",
        "detected_language",
        "certainty_percentage",
    )
    return union_all(
        [
            tagged,
            store.added_by(DEFERRED_REVIEWS, load_id).selectExpr(
                "review_id", "'unknown' AS status"
            ),
        ]
    )


def get_deferred_reviews(store: Store) -> DataFrame:
    """Return the current (review_id, review_text) of deferred reviews that are still untagged."""
    pending_ids = languages.untagged(
        store.read(DEFERRED_REVIEWS).select("review_id"), store.read(REVIEW_LANGUAGES)
    )
    return (
        store.read(REVIEWS)
        .select("review_id", "review_text")
        .join(pending_ids, "review_id", "left_semi")
    )


def process_backlog(
    store: Store, budget: int, name: str = "backlog", allow_untrained: bool = False
) -> None:
    """Run the enrichment until nothing is pending. Run n writes under the load id ``<name>-<n>``.

    All state is kept in the store, so the job can be stopped and restarted at any point. It resumes by completing
    the last run that wrote any tags.
    """
    last_run = (
        get_backlog_tags(store, name).selectExpr("coalesce(max(run_no), 0)").first()[0]
    )
    for run_no in count(max(last_run, 1)):
        if not enrich(
            store, f"{name}-{run_no}", budget, allow_untrained=allow_untrained
        ):
            return


def get_backlog_tags(store: Store, name: str = "backlog") -> DataFrame:
    """Return the tags written by ``process_backlog``, each with its ``run_no``."""
    tags = store.written(REVIEW_LANGUAGES).withColumn(
        "run_no", F.expr("try_cast(substring_index(load_id, '-', -1) AS int)")
    )
    return tags.filter(F.col("load_id") == F.concat(F.lit(f"{name}-"), "run_no"))


def store_replies(store: Store, raw_replies: DataFrame, load_id: str) -> None:
    """Tag stored reviews from recorded replies. Failed replies are logged, and their reviews stay pending."""
    with Scratch(store.spark) as scratch:
        classified_replies = scratch.hold(replies.classify_replies(raw_replies))
        tags = replies.extract_tags(classified_replies).join(
            store.read(REVIEWS), "review_id", "left_semi"
        )
        failed_replies = classified_replies.filter(
            "status NOT IN ('ok', 'no_result')"
        ).distinct()
        run_in_parallel(
            store.spark,
            lambda: add_tags(store, tags, load_id),
            lambda: store.insert(FAILED_REPLIES, failed_replies, load_id),
        )


def save_evaluation(store: Store, detections: DataFrame, name: str) -> None:
    """Write the confusion matrix and the per-language accuracy."""
    run_in_parallel(
        store.spark,
        lambda: store.insert(
            CONFUSION_MATRIX, languages.compute_confusion_matrix(detections), name
        ),
        lambda: store.insert(
            DETECTOR_ACCURACY, languages.compute_accuracy(detections), name
        ),
    )
