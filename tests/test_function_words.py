"""Check rejection of out-of-corpus languages against a word-by-word reference vote. The short texts are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from productlake.jobs import enrich
from productlake.operators.function_words import (
    FunctionWords,
    find_frequent_words,
    load_stop_words,
)
from productlake.plans.languages import tag_new_store
from productlake.sources.store import Store
from productlake.sources.tables import REVIEWS
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows

CORPUS_LANGUAGE_CODES = {
    "English": "en",
    "Spanish": "es",
    "French": "fr",
    "German": "de",
}
RELATED_LANGUAGES = ("Italian", "Polish", "Portuguese")
CORPUS = {
    "text": [
        "the cat and the dog of the town are in the park",
        "el gato y el perro de la casa que hay en la vía",
        None,
    ],
    "lang": ["en", "es", "es"],
}


def compute_accuracy_and_rejection_rate(tagged_df, data_dir):
    """Return the accuracy on corpus languages and the fraction of related-language reviews assigned no language."""
    tags = (
        pq.read_table(f"{data_dir}/review_languages.parquet")
        .sort_by([("tag_id", "descending")])
        .to_pylist()
    )
    labels = {tag["review_id"]: tag["detected_language"] for tag in tags}
    rows = [
        (labels.get(review_id), predicted)
        for review_id, predicted, _ in collect_rows(tagged_df)
    ]
    accuracy = np.mean(
        [
            predicted == CORPUS_LANGUAGE_CODES[label]
            for label, predicted in rows
            if label in CORPUS_LANGUAGE_CODES
        ]
    )
    return accuracy, np.mean(
        [predicted is None for label, predicted in rows if label in RELATED_LANGUAGES]
    )


def reference_is_foreign(text, language, function_words, alphabet):
    if language not in function_words.learned:
        return False
    words = set(regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()))
    known_letters = set(alphabet) | {
        letter
        for word_set in function_words.learned.values()
        for word in word_set
        for letter in word
    }
    foreign_words = {word for word in words if set(word) - known_letters}
    votes = len(words & function_words.learned[language])
    return len(foreign_words) > votes or any(
        len(foreign_words | words & other_words) > votes
        for other_words in function_words.rivals.values()
    )


def test_tag_new_store_rejects_most_reviews_in_related_languages(
    spark, sample_shop, tmp_path
):
    accuracy, rejection_rate = compute_accuracy_and_rejection_rate(
        tag_new_store(spark, sample_shop, str(tmp_path)), sample_shop
    )
    assert accuracy >= 0.9 and rejection_rate >= 0.8
    function_words = enrich.load_detector(Store(spark, tmp_path)).words
    assert set(function_words.learned) == set(CORPUS_LANGUAGE_CODES.values())
    assert set(load_stop_words()) - set(function_words.rivals) == set(
        map(str.lower, CORPUS_LANGUAGE_CODES)
    )


def test_voting_matches_reference_without_shuffle(spark, sample_shop):
    stop_words = {name: set(words) for name, words in load_stop_words().items()}
    function_words = FunctionWords(
        {"es": stop_words.pop("spanish"), "en": stop_words.pop("english")}, stop_words
    )
    alphabet = "xz]^\\"
    texts = pq.read_table(f"{sample_shop}/reviews.parquet")["review_text"].to_pylist()
    texts += [
        None,
        "",
        "12 ?",
        "NÃO não",
        "el não",
        "łódź",
        "𐌰𐌱",
        "el " * 200_000 + "não muito",
    ] * 4
    languages = (
        np.random.default_rng(1)
        .choice(["es", "en", "es", "zh", None], len(texts))
        .tolist()
    )
    df = spark.createDataFrame(
        pa.table({"n": range(len(texts)), "text": texts, "language": languages})
    )
    result = df.select(
        "n", function_words.outvote(F.col("text"), F.col("language"), alphabet)
    )
    expected = [
        reference_is_foreign(text, language, function_words, alphabet)
        for text, language in zip(texts, languages)
    ]
    assert 0.1 < np.mean(expected) < 0.9
    assert_rows_equal(result, enumerate(expected))
    assert "Exchange" not in get_physical_plan(result)


def test_handles_languages_without_stop_word_list_or_whitespace(spark):
    unsegmented_text = "。".join(
        chr(0x4E00 + n) + chr(0x4E01 + n) for n in range(2_000)
    )
    texts = {
        "es": CORPUS["text"][1],
        "pl": "w domu i w lesie nie ma się z kim bawić",
        "zh": unsegmented_text,
    }
    examples = spark.createDataFrame(
        pa.table({"language_name": list(texts), "text": list(texts.values())})
    )
    function_words = FunctionWords.match(
        find_frequent_words(examples, F.col("text")), load_stop_words()
    )
    assert function_words.learned == {
        "es": {*texts["es"].split(), *load_stop_words()["spanish"]},
        "pl": set(texts["pl"].split()),
    }
    assert set(load_stop_words()) - set(function_words.rivals) == {"spanish"}


def test_rejected_reviews_can_be_deferred_after_crash_during_model_save(
    spark, tmp_path, crash
):
    store = Store(spark, tmp_path)
    corpus = spark.createDataFrame(pa.table(CORPUS))
    # The last text is a tie: four of its words are Spanish in this corpus, and four are Portuguese stop words.
    texts = [
        "el perro de la casa",
        "eu não tenho um gato",
        "the dog",
        "!!",
        None,
        "o gato não está em casa",
    ]
    store.insert(
        REVIEWS,
        spark.createDataFrame(pa.table({"review_id": range(6), "review_text": texts})),
        "import",
    )
    with crash(enrich.FUNCTION_WORDS):
        enrich.train_from_corpus(store, corpus, holds_back=True)
    trained_detector = enrich.train_from_corpus(store, corpus, holds_back=True)
    loaded_detector = enrich.load_detector(store)
    assert loaded_detector.words == trained_detector.words
    enrich.enrich(store, "a", detector=loaded_detector)
    expected = [
        (0, "ok", "es"),
        (1, "unknown", None),
        (2, "ok", "en"),
        (3, "no_result", None),
        (4, "no_result", None),
    ]
    assert_rows_equal(
        enrich.get_enrichment_outcomes(store, "a").drop("certainty_percentage"),
        [*expected, (5, "ok", "es")],
    )
    assert_rows_equal(enrich.get_deferred_reviews(store), [(1, texts[1])])
