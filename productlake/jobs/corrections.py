"""Jobs that update stored rows to apply review edits and correct language tags. Each writes an audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.increments import SITE_REVIEW_KEY
from productlake.operators.keyed import first_per_key, lookup_join
from productlake.operators.languages import find_suspect_tags
from productlake.operators.reviews import (
    EDITABLE_COLUMNS,
    edited_reviews,
    get_latest_values,
)
from productlake.sources.feeds import repartition_small_scan
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS, Table

REVIEW_EDITS = Table(
    "review_edits",
    dict(review_id="bigint", text_changed="boolean", tags_removed="bigint"),
    ("load_id", "review_id"),
)
TAG_REPLACEMENTS = Table(
    "tag_replacements",
    dict(
        tag_id="bigint",
        review_id="bigint",
        old_language="string",
        old_certainty="int",
        new_language="string",
        new_certainty="int",
    ),
    key=("load_id", "tag_id"),
)


def apply_edits(store: Store, review_records: DataFrame, load_id: str) -> None:
    """Update the stored reviews that differ from their latest record."""
    update_review_values(store, get_latest_values(review_records), load_id)


def update_review_values(store: Store, latest_values: DataFrame, load_id: str) -> None:
    """Update stored reviews by ``SITE_REVIEW_KEY``, deleting the language tags of those whose text changed.

    Tags are deleted before their review is updated. If a run is interrupted, the remaining reviews still differ
    from their records, so the next run picks them up. Once all of them match, a rerun is a no-op.
    """
    with Scratch(store.spark) as scratch:
        stored_reviews = store.sifted(REVIEWS, latest_values.select(*SITE_REVIEW_KEY))
        edits = scratch.hold(edited_reviews(stored_reviews, latest_values))
        text_changed_ids = edits.filter("text_changed").select("review_id")
        stale_tags = lookup_join(
            store.sifted(REVIEW_LANGUAGES, text_changed_ids),
            text_changed_ids,
            ["review_id"],
            "left_semi",
        )
        tag_counts = stale_tags.groupBy("review_id").agg(
            F.expr("count(*) AS tags_removed")
        )
        store.insert(
            REVIEW_EDITS,
            edits.join(tag_counts, "review_id", "left").fillna({"tags_removed": 0}),
            load_id,
        )
        store.remove(REVIEW_LANGUAGES, stale_tags)
        store.replace(REVIEWS, edits)


def build_edit_report(store: Store, load_id: str) -> DataFrame:
    """Return the reviews that a load edited, with their current values and the number of tags removed."""
    edits = store.added_by(REVIEW_EDITS, load_id).drop("load_id")
    return (
        store.read(REVIEWS)
        .select("review_id", *EDITABLE_COLUMNS)
        .join(edits, "review_id")
    )


def redetect_languages(store: Store, load_id: str) -> None:
    """Overwrite each review's effective tag if its full text is confidently detected as another language.

    All replacements are recorded before any tag is updated. A retry only replays the recorded replacements, so
    detection never depends on tags that this job has already corrected.
    """

    def record_replacements() -> None:
        tags = _get_effective_tags(store)
        suspect_tags = find_suspect_tags(
            repartition_small_scan(store.read(REVIEWS), "review_id"), tags
        ).selectExpr(
            "tag_id",
            "suggested_language AS new_language",
            "certainty_percentage AS new_certainty",
        )
        old_tags = tags.withColumnsRenamed(
            {
                "detected_language": "old_language",
                "certainty_percentage": "old_certainty",
            }
        )
        store.insert(TAG_REPLACEMENTS, old_tags.join(suspect_tags, "tag_id"), load_id)

    store.once(f"redetection/{load_id}", record_replacements)
    replacements = store.added_by(TAG_REPLACEMENTS, load_id).drop(
        "review_id", "load_id"
    )
    tags_to_update = (
        store.read(REVIEW_LANGUAGES)
        .join(replacements, "tag_id")
        .filter("detected_language <=> old_language")
    )
    new_values = {
        "detected_language": F.col("new_language"),
        "certainty_percentage": F.col("new_certainty"),
    }
    store.replace(REVIEW_LANGUAGES, tags_to_update.withColumns(new_values))


def build_redetection_report(store: Store, load_id: str) -> DataFrame:
    """Return each stored review's current effective tag, along with its language before the redetection run."""
    tags = _get_effective_tags(store).join(
        store.read(REVIEWS), "review_id", "left_semi"
    )
    old_languages = store.added_by(TAG_REPLACEMENTS, load_id).select(
        "tag_id", "old_language"
    )
    return tags.join(old_languages, "tag_id", "left").selectExpr(
        "review_id",
        "tag_id",
        "coalesce(old_language, detected_language) AS stored_language",
        "detected_language",
        "certainty_percentage",
        "NOT stored_language <=> detected_language AS replaced",
    )


def _get_effective_tags(store: Store) -> DataFrame:
    return first_per_key(store.read(REVIEW_LANGUAGES), ["review_id"], ["tag_id"])
