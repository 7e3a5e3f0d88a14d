"""Tag a store whose languages are not known in advance, using only a few language service calls per language.

1. ``get_or_create_group_detector`` clusters the reviews into language groups and labels those that it can from the
   store's tags or a corpus.
2. ``enrich`` with that detector tags the reviews in labeled groups and defers the rest.
3. ``sample_reviews_for_labeling`` picks a few reviews per unlabeled group. The service's replies become their tags.
4. ``get_or_create_group_detector`` with ``groups_from`` labels the remaining groups from these tags, and ``enrich``
   retries the deferred reviews.
"""

from pyspark.sql import DataFrame

from productlake.jobs.enrich import SAVED_DETECTORS, load_detector, save_detector
from productlake.operators import languages
from productlake.operators.discovery import DEFAULT_NUM_CLUSTERS, GroupDetector
from productlake.operators.languages import WORDS_ONLY, LanguageDetector
from productlake.session import run_in_parallel
from productlake.sources.feeds import repartition_small_scan
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS

DEFAULT_SAMPLES = 10


def get_or_create_group_detector(
    store: Store,
    name: str,
    corpus: DataFrame | None = None,
    groups_from: str | None = None,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
) -> GroupDetector:
    """Load the named detector, or build it from the store's reviews and save it if it does not exist.

    Its groups are found by clustering, or reused from the saved detector ``groups_from``. They are labeled from the
    store's current tags, falling back to a ``(text, lang)`` corpus.
    """
    if not store.added_by(SAVED_DETECTORS, name).isEmpty():
        return _load_group_detector(store, name)

    def label_groups_from_tags() -> GroupDetector:
        base_detector = (
            _load_group_detector(store, groups_from)
            if groups_from
            else GroupDetector.discover(_reviews(store), num_clusters)
        )
        tags = store.read(REVIEW_LANGUAGES)
        return (
            base_detector
            if tags.isEmpty()
            else base_detector.named_by(
                languages.get_labelled_reviews(_reviews(store), tags)
            )
        )

    if corpus is None:
        detector = label_groups_from_tags()
    else:
        examples = repartition_small_scan(
            languages.corpus_to_examples(corpus), "review_text"
        )
        group_detector, corpus_detector = run_in_parallel(
            store.spark,
            label_groups_from_tags,
            lambda: LanguageDetector.train(examples, WORDS_ONLY),
        )
        detector = group_detector.named_like(corpus_detector.model)
    save_detector(store, detector, name)
    return detector


def sample_reviews_for_labeling(
    store: Store, detector: GroupDetector, per_group: int = DEFAULT_SAMPLES
) -> DataFrame:
    """Sample the untagged reviews to send to a language service so that every group can be labeled."""
    return detector.samples(
        languages.untagged(_reviews(store), store.read(REVIEW_LANGUAGES)), per_group
    )


def assign_review_groups(store: Store, detector: GroupDetector) -> DataFrame:
    """Return (review_id, language_group) for all reviews, including those in unlabeled groups."""
    return detector.grouped(_reviews(store)).drop("percentage")


def _reviews(store: Store) -> DataFrame:
    return repartition_small_scan(
        store.read(REVIEWS).select("review_id", "review_text"), "review_id"
    )


def _load_group_detector(store: Store, name: str) -> GroupDetector:
    if not isinstance(detector := load_detector(store, name), GroupDetector):
        raise ValueError(
            f"The store has no detector of groups under the name {name!r}."
        )
    return detector
