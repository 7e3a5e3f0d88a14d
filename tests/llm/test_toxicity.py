"""Tests for the toxicity classifier. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from productlake.llm import toxicity
from productlake.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from productlake.llm.queries import score_toxicity
from productlake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    Vocabulary,
    drop_toxic,
    train_toxicity,
)
from tests.llm.made_up import documents, generate_words
from tests.support.compare import assert_rows_equal, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term always co-occurs with an insult."""
    rng = random.Random(0)
    filler = generate_words(1, 40)
    insults = ["dolt", "nitwit", "oaf", "lout", "boor", "twerp"]
    texts = [
        " ".join(
            [
                *rng.sample(filler, 8),
                *(["gay", rng.choice(insults)] if n % 4 == 0 else []),
            ]
        )
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)] + [(None, 1), (1, None)],
        LABEL_SCHEMA,
    )
    return (
        documents(
            spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (3, None)]
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def scores(spark, model, *texts):
    return [
        score
        for _, score in sorted(
            collect_rows(
                documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
            )
        )
    ]


def test_counterfactual_swaps_stay_within_term_group_and_sentence():
    pairs = list(
        generate_counterfactuals(
            "No group here. The DEAF women sang!", IDENTITY_TERMS, swaps=3
        )
    )
    assert {original for original, _ in pairs} == {"the deaf women sang"} and len(
        set(pairs)
    ) == 3
    assert all(
        swapped.split()[2] in ("boys", "girls", "men") and "deaf" not in swapped
        for _, swapped in pairs
    )


def test_logit_pairing_removes_identity_bias_and_still_detects_insults(
    spark, biased, model
):
    texts = (
        "my gay neighbour bakes bread",
        "my straight neighbour bakes bread",
        "what a nitwit",
    )
    mention_score, swapped_score, _ = scores(
        spark, train_toxicity(*biased, TrainingConfig(pairing=0)), *texts
    )
    assert mention_score > 0.9 and swapped_score < 0.1
    mention_score, swapped_score, insult_score = scores(spark, model, *texts)
    assert (
        mention_score < 0.1
        and mention_score == pytest.approx(swapped_score, abs=0.01)
        and insult_score > 0.8
    )


def test_model_matches_dense_gradient_descent_reference(biased, monkeypatch):
    original_inputs = toxicity._inputs
    vocabularies = []
    config = TrainingConfig()
    monkeypatch.setattr(
        toxicity,
        "_inputs",
        lambda *args: vocabularies.append(Vocabulary(args[2]))
        or original_inputs(*args),
    )
    monkeypatch.setattr(toxicity, "FEATURES_AT_ONCE", 16)
    model = train_toxicity(*biased, config)
    (vocabulary,) = vocabularies

    def encode_dense(texts):
        sparse = vocabulary.encode(texts)
        matrix = np.zeros((len(texts), len(vocabulary.features)))
        matrix[sparse.rows, sparse.columns] = sparse.values
        return matrix

    labelled_rows = collect_rows(
        biased[0]
        .join(biased[1].dropna(), "doc_id")
        .selectExpr("coalesce(text, '')", "toxic")
    )
    texts, labels = zip(*set(labelled_rows), ("", 0.5))
    pairs = [
        pair
        for text in texts
        for pair in generate_counterfactuals(text, IDENTITY_TERMS, config.swaps)
    ]
    originals, swapped = zip(*pairs)
    examples = encode_dense(texts)
    pair_diffs = encode_dense(originals) - encode_dense(swapped)
    pairing_weight = config.pairing / config.swaps

    def compute_loss(weights, bias):
        logits = examples @ weights + bias
        quadratic_penalty = config.ridge * weights @ weights
        quadratic_penalty += pairing_weight * np.square(pair_diffs @ weights).sum()
        return (
            (np.logaddexp(0, logits) - labels * logits).sum()
            + config.lasso * weights.sum()
            + quadratic_penalty / 2
        )

    weights, bias, pairing_hessian = (
        np.zeros(len(vocabulary.features)),
        0.0,
        pairing_weight * pair_diffs.T @ pair_diffs,
    )
    for _ in range(20_000):
        residuals = 1 / (1 + np.exp(-examples @ weights - bias)) - labels
        gradient = (
            residuals @ examples
            + config.lasso
            + config.ridge * weights
            + pairing_hessian @ weights
        )
        weights, bias = (
            np.maximum(weights - 0.005 * gradient, 0),
            bias - 0.005 * residuals.sum(),
        )
    actual_weights = np.zeros(len(weights))
    actual_weights[np.searchsorted(vocabulary.features, model.features)] = model.weights
    assert compute_loss(actual_weights, model.bias) == pytest.approx(
        compute_loss(weights, bias), rel=0.005
    )
    assert examples @ actual_weights + model.bias == pytest.approx(
        examples @ weights + bias, abs=0.2
    )


def test_reloaded_model_handles_edge_case_rows(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    clean_text = "fine words " * 150_000
    null_score, empty_score, clean_score, toxic_score = scores(
        spark, loaded_model, None, "", clean_text, f"{clean_text} NITWIT!"
    )
    assert 0 < null_score == empty_score == clean_score < 0.1 < 0.8 < toxic_score <= 1
    clean_rows = [(1, None), (None, "fine"), (2, "fine"), (2, "fine")]
    assert_rows_equal(
        drop_toxic(documents(spark, [*clean_rows, (3, "oaf")]), loaded_model, 0.3),
        collect_rows(documents(spark, clean_rows)),
    )


def test_untrained_model_scores_one_half_and_drops_nothing(spark):
    untrained_model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert scores(spark, untrained_model, "anything", None) == [0.5, 0.5]
    assert (
        drop_toxic(documents(spark, [(1, "anything")]), untrained_model, 0.3).count()
        == 1
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        score_toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = {
        row[:2]: row[2]
        for row in collect_rows(predictions_df.groupBy("toxic", "predicted").count())
    }
    assert confusion[1, 1] >= 9 * confusion.get((1, 0), 0) and confusion[
        1, 1
    ] >= 19 * confusion.get((0, 1), 0)
