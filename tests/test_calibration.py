"""Tests for certainty calibration against observed accuracy, and for rejecting languages unseen in training."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from productlake.jobs import enrich
from productlake.operators.calibration import (
    Calibration,
    EvidenceModel,
    cross_validate,
    weighted_quantile,
)
from productlake.operators.languages import (
    WORDS_ONLY,
    get_labelled_reviews,
    count_trigrams,
)
from productlake.plans.languages import calibrate_language_certainty
from productlake.sources.feeds import Dataset
from productlake.sources.files import materialize
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES
from tests.support.compare import assert_rows_equal, contents, collect_rows


def test_fit_recovers_curve_parameters():
    margins = np.arange(0, 100, 0.5)
    correct_counts = 1_000 * 0.9 / (1 + np.exp(-margins / 4))
    assert Calibration.fit(
        margins, correct_counts, 1_000 - correct_counts
    ) == pytest.approx((4, 0.9), rel=0.01)
    assert (
        weighted_quantile(np.array([0.9, 0.1, 0.5, 0.3]), np.array([90, 2, 5, 3]), 0.05)
        == 0.5
    )


def test_certainty_matches_observed_accuracy(spark, sample_shop, tmp_path):
    results = calibrate_language_certainty(spark, sample_shop, str(tmp_path)).toPandas()
    results["right"] = 100.0 * (results.stored_language == results.detected_language)
    results["certainty"] = results.certainty_percentage
    assert len(results) > 2_500 and results.review_id.is_unique
    assert (
        results.right.mean() > 95
        and abs(results.certainty.mean() - results.right.mean()) < 1
    )
    bands = results.groupby(np.minimum(results.certainty // 10, 9) * 10).agg(
        size=("right", "size"), certainty=("certainty", "mean"), right=("right", "mean")
    )
    assert (
        (bands.certainty - bands.right).abs() <= 5 + 150 / np.sqrt(bands["size"])
    ).all()
    least_certain = results.sort_values(["certainty", "review_id"]).head(
        len(results) // 50
    )
    assert 100 - least_certain.right.mean() > 3 * (100 - results.right.mean())
    store = Store.working_copy(Dataset(spark, sample_shop), tmp_path)
    assert_rows_equal(
        store.read(enrich.CERTAINTY_BANDS).drop("load_id"), bands.itertuples()
    )
    assert store.written(REVIEW_LANGUAGES).isEmpty()
    enrich.enrich(store, "later", detector="calibrated")
    new_tags_df = store.written(REVIEW_LANGUAGES)
    mean, maximum = new_tags_df.selectExpr(
        "avg(certainty_percentage)", "max(certainty_percentage)"
    ).first()
    assert abs(mean - results.right.mean()) < 2 and maximum < 100


def test_cross_validation_does_not_leak_held_out_labels(spark, data_root):
    data = Dataset(spark, data_root / "sf0.001")
    examples_df = materialize(get_labelled_reviews(data.reviews, data.review_languages))
    mislabelled_df = examples_df.withColumn(
        "language_name", F.expr("IF(review_id % 2 = 0, 'X', language_name)")
    )
    expected_df, actual_df = (
        cross_validate(df, 2).where("review_id % 2 = 0")
        for df in (examples_df, mislabelled_df)
    )
    assert_rows_equal(
        actual_df.drop("stored_language"),
        collect_rows(expected_df.drop("stored_language")),
    )


def test_evidence_is_unchanged_when_model_is_too_large_to_broadcast(spark, messy_shop):
    data = Dataset(spark, messy_shop)
    examples_df = get_labelled_reviews(data.reviews, data.review_languages)
    counts_df = materialize(
        count_trigrams(examples_df, WORDS_ONLY.text(), once_per_text=True)
    )
    expected_df, actual_df = (
        EvidenceModel(counts_df, n).evidence(data.reviews, "review_id")
        for n in (2**20, 2_000)
    )
    rounded_exprs = "review_id", "language", "round(margin, 6)", "round(familiarity, 6)"
    assert_rows_equal(
        actual_df.selectExpr(*rounded_exprs),
        collect_rows(expected_df.selectExpr(*rounded_exprs)),
    )


# The second case is harder: mislabelled Russian reviews make up much of the training data for the rarest languages.
@pytest.mark.parametrize(
    "unlearned, refused",
    [(("Italian", "Polish", "Portuguese"), 0.9), (("French", "Russian"), 0.8)],
)
def test_unseen_languages_stay_pending(
    spark, sample_shop, build_shop, tmp_path, crash, unlearned, refused
):
    reviews = pq.read_table(f"{sample_shop}/reviews.parquet").to_pylist()
    tags = pq.read_table(f"{sample_shop}/review_languages.parquet").to_pylist()
    labels = {
        tag["review_id"]: tag["detected_language"]
        for tag in sorted(tags, key=lambda tag: -tag["tag_id"])
    }
    train_tags = [
        tag
        for tag in tags
        if tag["review_id"] % 5 and labels[tag["review_id"]] not in unlearned
    ]
    store = Store.working_copy(
        Dataset(spark, build_shop(reviews=reviews, review_languages=train_tags)),
        tmp_path,
    )
    with crash(enrich.DEFERRED_REVIEWS):
        enrich.tag_known_languages(store, "a")
    enrich.tag_known_languages(store, "a")
    outcomes = collect_rows(enrich.get_enrichment_outcomes(store, "a"))
    pending_ids = {row["review_id"] for row in reviews} - {
        tag["review_id"] for tag in train_tags
    }
    assert sorted(row[0] for row in outcomes) == sorted(pending_ids)
    predictions = [
        (labels[row[0]], *row[1:3])
        for row in outcomes
        if labels.get(row[0]) and row[1] != "no_result"
    ]
    assert (
        np.mean(
            [
                status == "unknown"
                for label, status, _ in predictions
                if label in unlearned
            ]
        )
        >= refused
    )
    assert (
        np.mean(
            [
                language == label
                for label, _, language in predictions
                if label not in unlearned
            ]
        )
        > 0.88
    )
    deferred_ids = {
        review_id for review_id, status, *_ in outcomes if status == "unknown"
    }
    expected = [
        (row["review_id"], row["review_text"])
        for row in reviews
        if row["review_id"] in deferred_ids
    ]
    assert_rows_equal(enrich.get_deferred_reviews(store), expected)
    files_before = contents(tmp_path)
    assert not enrich.enrich(store, "b", budget=10, detector="known-languages")
    assert contents(tmp_path) == files_before
