"""Tests for applying review edits, correcting language tags and tagging a new store. All reviews are synthetic."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from productlake.cli import main
from productlake.jobs import corrections, enrich
from productlake.operators.languages import corpus_to_examples
from productlake.plans.languages import redetect_suspect_tags, tag_new_store
from productlake.sources.feeds import Dataset
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS
from tests.support.compare import assert_rows_equal, collect_rows


def read_effective_tags(data_dir):
    tags = (
        pq.read_table(f"{data_dir}/review_languages.parquet")
        .sort_by([("tag_id", "descending")])
        .to_pylist()
    )
    return tags, {tag["review_id"]: tag for tag in tags}


def crash_during_replace(monkeypatch, job):
    original_replace = Store.replace

    def replace_half_then_fail(store, table, rows):
        original_replace(store, table, rows.filter("review_id % 2 = 0"))
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Store, "replace", replace_half_then_fail)
        job()


def test_apply_edits_recovers_from_crash_and_is_idempotent(
    spark, build_shop, tmp_path, monkeypatch
):
    base_review = dict(
        item_id="pp_1", review_title="Fine", review_text="good", review_rating=4
    )
    base_edit = dict(item_id="pp_1", scraped_at=datetime(2024, 7, 1))
    data_dir = build_shop(
        reviews=[
            dict(base_review, review_id=n, user_id=user_id)
            for n, user_id in enumerate([7, 7, 8, 9, 0], 1)
        ],
        scraped_reviews=[
            dict(base_edit, record_id=1, user_id=7, review_text="first edit"),
            dict(
                base_edit, record_id=2, user_id=7, review_text="Good", review_rating="6"
            ),
            dict(
                base_edit,
                record_id=3,
                user_id=8,
                review_text="good",
                review_title="x" * 301,
                review_rating="5",
            ),
            dict(
                base_edit, record_id=4, user_id=9, review_text="good", review_rating="4"
            ),
            dict(base_edit, record_id=5, user_id=0, review_text="unknown review"),
        ],
        review_languages=[
            (1, 1, "English", 90),
            (2, 1, "French", 10),
            (3, 3, "English", 90),
        ],
    )
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset, tmp_path)
    crash_during_replace(
        monkeypatch,
        lambda: corrections.apply_edits(store, dataset.scraped_reviews, "a"),
    )
    corrections.apply_edits(store, dataset.scraped_reviews, "a")
    assert_rows_equal(store.read(REVIEW_LANGUAGES).select("tag_id"), [(3,)])
    enrich.enrich(store, "again")
    corrections.apply_edits(store, dataset.scraped_reviews, "a")
    assert_rows_equal(
        store.read(REVIEW_LANGUAGES).select("review_id"), [(n,) for n in range(1, 6)]
    )
    assert_rows_equal(
        store.read(REVIEWS).select("review_id"), [(n,) for n in range(1, 6)]
    )
    assert_rows_equal(
        corrections.build_edit_report(store, "a"),
        [
            (1, "Fine", "Good", None, 4, True, 2),
            (2, "Fine", "Good", None, 4, True, 0),
            (3, "x" * 300, "good", None, 5, False, 0),
        ],
    )


def test_redetection_corrects_mislabeled_tags_after_crash(
    spark, build_shop, sample_shop, tmp_path, monkeypatch
):
    tags, effective_tags = read_effective_tags(sample_shop)
    original_languages = {
        tag["tag_id"]: tag["detected_language"]
        for tag in list(effective_tags.values())[::50]
        if tag["detected_language"]
    }
    for tag in tags:
        if tag["tag_id"] in original_languages:
            tag["detected_language"] = (
                "Polish" if tag["detected_language"] == "German" else "German"
            )
    data_dir = build_shop(
        reviews=pq.read_table(f"{sample_shop}/reviews.parquet").to_pylist(),
        review_languages=tags,
    )
    crash_during_replace(
        monkeypatch, lambda: redetect_suspect_tags(spark, data_dir, str(tmp_path))
    )
    rows = redetect_suspect_tags(spark, data_dir, str(tmp_path)).collect()
    assert all(
        row.stored_language == effective_tags[row.review_id]["detected_language"]
        for row in rows
    )
    assert sum(
        original_languages.get(row.tag_id, "") == row.detected_language for row in rows
    ) >= 0.8 * len(original_languages)
    assert sum(
        row.replaced for row in rows if row.tag_id not in original_languages
    ) <= 0.05 * len(rows)
    store = Store.working_copy(Dataset(spark, data_dir), tmp_path)
    assert_rows_equal(
        store.read(REVIEW_LANGUAGES).select("tag_id"),
        [(tag["tag_id"],) for tag in tags],
    )
    assert_rows_equal(
        store.read(corrections.TAG_REPLACEMENTS).select(
            "tag_id", "old_language", "new_language"
        ),
        [row[1:4] for row in rows if row.replaced],
    )


def test_tags_new_store_from_corpus(spark, sample_shop):
    _, effective_tags = read_effective_tags(sample_shop)
    predictions = {
        row[0]: row[1] for row in collect_rows(tag_new_store(spark, sample_shop))
    }
    assert (
        len(predictions) == pq.read_metadata(f"{sample_shop}/reviews.parquet").num_rows
    )
    for expected in (
        {"English": "en", "Spanish": "es", "French": "fr", "German": "de"},
        dict.fromkeys(["Russian", "Greek", "Japanese"]),
    ):
        labels = (
            (review_id, tag["detected_language"])
            for review_id, tag in effective_tags.items()
            if review_id in predictions
        )
        matches = Counter(
            predictions[review_id] == expected[label]
            for review_id, label in labels
            if label in expected
        )
        assert matches[True] >= 0.88 * matches.total()


def test_corpus_trained_detector_classifies_holdout_texts_in_another_store(
    spark, sample_shop, tmp_path
):
    corpus = spark.read.parquet(f"{sample_shop}/documents.parquet")
    detector_dir = tmp_path / "a"
    target_dir = tmp_path / "b"
    corpus.filter("doc_id % 4 > 0").write.parquet(str(tmp_path / "corpus"))
    holdout_df = corpus_to_examples(corpus.filter("doc_id % 4 = 0")).selectExpr(
        "*", "language_name AS review_title"
    )
    Store(spark, target_dir).insert_numbered(
        REVIEWS, holdout_df.distinct(), "a", ["review_text", "review_title"]
    )
    main(
        [
            "train-detector",
            "--store",
            str(detector_dir),
            "--corpus",
            str(tmp_path / "corpus"),
        ]
    )
    main(
        f"tag-languages --store {target_dir} --load-id a --detector-store {detector_dir} --max-reviews all".split()
    )
    tagged_df = (
        Store(spark, target_dir)
        .read(REVIEWS)
        .join(Store(spark, target_dir).read(REVIEW_LANGUAGES), "review_id")
    )
    assert (
        tagged_df.filter("detected_language = review_title").count()
        >= 0.95 * holdout_df.distinct().count()
    )


@pytest.mark.parametrize("compacts", [False, True])
def test_highest_tag_ids_are_not_reused_after_deletion(
    spark, build_shop, tmp_path, compacts
):
    data_dir = build_shop(
        reviews=[
            dict(review_id=n, item_id="pp_1", user_id=n, review_text="good")
            for n in range(1, 3_001)
        ],
        scraped_reviews=[
            dict(record_id=n, item_id="pp_1", user_id=n, review_text="fine")
            for n in range(2_001, 3_001)
        ],
        review_languages=[(n, n, "English", 90) for n in range(1, 3_001)],
    )
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset, tmp_path)
    corrections.apply_edits(store, dataset.scraped_reviews, "edits")
    if compacts:
        store.compact(REVIEW_LANGUAGES)
    enrich.enrich(store, "again")
    assert_rows_equal(
        store.read(REVIEW_LANGUAGES).select("review_id"),
        [(n,) for n in range(1, 3_001)],
    )
    assert store.added_by(REVIEW_LANGUAGES, "again").filter("tag_id <= 3000").isEmpty()
