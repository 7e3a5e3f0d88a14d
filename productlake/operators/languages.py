"""Detecting the language of reviews with a character-trigram model learned from those already tagged."""

from collections.abc import Mapping
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.functions.text import has_letter, head
from productlake.functions.trigrams import (
    count_trigrams_per_partition,
    count_trigrams_by_predicted_label,
    summed_weights,
    trigrams,
    build_weight_matrix,
)
from productlake.operators.bayes import BROADCAST_BYTES, NaiveBayes, Smoothing, add_one
from productlake.operators.keyed import lookup_join, split_by_bloom_filter, union_all
from productlake.operators.ordered import find_nth_smallest
from productlake.operators.reviews import first_tags
from productlake.session import run_in_parallel
from productlake.sources.files import materialize

# Unless told otherwise, an enrichment run takes this many reviews and judges each by this many characters.
DEFAULT_BUDGET = 500_000
DEFAULT_MAX_CHARS = 100

# Sums of the same terms can differ this much by their order, so closer scores count as equal.
SCORE_TIE_TOLERANCE = 1e-9

# A letter belongs to a language's alphabet if it makes up this share of the language's characters.
MIN_ALPHABET_SHARE = 1e-4


def untagged(reviews: DataFrame, tags: DataFrame) -> DataFrame:
    """The reviews without any tag. A tag without language counts: that review has been tried."""
    # Catalyst would move an anti join ahead of any step that shortens the texts, and so shuffle them whole.
    tried = tags.selectExpr("review_id", "true AS _tried").distinct()
    return (
        reviews.join(tried, "review_id", "left").filter("_tried IS NULL").drop("_tried")
    )


def with_ids(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """The reviews that a written table of different ids lists. Nearly all others are dropped where they are read."""
    likely, _ = split_by_bloom_filter(reviews, ids)
    return likely.join(ids, "review_id")


def within_budget(reviews: DataFrame, tags: DataFrame, budget: int | None) -> Column:
    """The condition on review_id that the first ``budget`` untagged reviews meet. As a filter it reaches the scan."""
    if budget is None:
        return F.lit(True)
    if budget <= 0:
        return F.lit(False)
    size, low, high = reviews.selectExpr(
        "count(*)", "min(review_id)", "max(review_id)"
    ).first()
    if size <= budget:
        return F.lit(True)
    return F.col("review_id") <= find_nth_smallest(
        untagged(reviews, tags), "review_id", budget, low, high
    )


def get_labelled_reviews(reviews: DataFrame, tags: DataFrame) -> DataFrame:
    """(review_id, review_text, language_name) for the reviews whose first tag names a language."""
    labels = (
        first_tags(tags)
        .selectExpr("review_id", "detected_language AS language_name")
        .filter("language_name IS NOT NULL")
    )
    return reviews.select("review_id", "review_text").join(labels, "review_id")


def corpus_to_examples(corpus: DataFrame) -> DataFrame:
    """The rows of any ``(text, lang)`` table that have both, in the form of labelled reviews."""
    return corpus.selectExpr("text AS review_text", "lang AS language_name").dropna()


def count_trigrams(
    examples: DataFrame, text: Column, once_per_text: bool = False
) -> DataFrame:
    """(language_name, trigram, occurrences) over the ``text`` of labelled reviews."""
    return _sum_trigram_counts(
        count_trigrams_per_partition(examples, "language_name", text, once_per_text)
    )


def _sum_trigram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language_name", "trigram").agg(
        F.expr("sum(occurrences) AS occurrences")
    )


class TrigramModel(NaiveBayes):
    """The model of a written table of trigram counts."""

    def __init__(
        self,
        counts: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        smoothing: Smoothing = add_one,
    ):
        renamed = counts.selectExpr(
            "language_name AS label", "trigram AS feature", "occurrences"
        )
        super().__init__(renamed, smoothing, broadcast_bytes)
        self.counts = counts.select("language_name", "trigram", "occurrences")
        self._matrix = None
        if self.labels and self.fits_broadcast:
            weights = self.weights().drop("frequency").toArrow()
            self._matrix = counts.sparkSession.sparkContext.broadcast(
                build_weight_matrix(weights)
            )

    def profiles(self) -> DataFrame:
        """The counts with the ``log_prob`` of each trigram in its language."""
        labels = F.lit(self.labels).cast("array<string>")
        total, added = (
            F.map_from_arrays(labels, F.lit(list(values)).cast("array<double>"))[
                F.col("language_name")
            ]
            for values in (self.totals.values(), self.added)
        )
        probability = (F.col("occurrences") + added) / (total + added * self.vocabulary)
        return self.counts.withColumn("log_prob", F.ln(probability))

    def alphabet(self) -> list[str]:
        """The characters that are usual in any of the languages, of which each can have only so many."""
        characters = self.counts.groupBy(
            "language_name", F.expr("substring(trigram, 2, 1) AS character")
        )
        totals = F.map_from_arrays(
            F.lit(self.labels), F.lit(list(self.totals.values()))
        )
        share = F.sum("occurrences") / totals[F.col("language_name")]
        usual = characters.agg(share.alias("share")).filter(
            F.col("share") >= MIN_ALPHABET_SHARE
        )
        return sorted(usual.select(F.collect_set("character")).first()[0])

    def score(self, rows: DataFrame, keys: list[str], text: Column) -> DataFrame:
        """``log_likelihoods`` of the text's trigrams; without any shuffle if the whole model may be broadcast."""
        if self._matrix:
            return rows.select(
                *keys, summed_weights(text, self._matrix).alias("scores")
            )
        return self.log_likelihoods(
            rows.select(*keys, trigrams(text).alias("features")), keys
        )

    def recounted(
        self, reviews: DataFrame, text: Column, renamed: Mapping[str, str]
    ) -> DataFrame:
        """``trigram_counts``, once per text, with each review under its ``top_language`` or that one's new name.

        If the whole model may be broadcast, a text is cut into trigrams once for both its scores and its counts.
        """
        if self._matrix:
            names = [renamed.get(label, label) for label in self.labels]
            return _sum_trigram_counts(
                count_trigrams_by_predicted_label(
                    reviews,
                    "language_name",
                    text,
                    self._matrix,
                    names,
                    SCORE_TIE_TOLERANCE,
                )
            )
        found = predict_language(
            reviews.withColumn("text", text), F.col("text"), self, "text"
        )
        examples = found.selectExpr("text", "detected_language AS language_name")
        if renamed:
            examples = examples.replace(dict(renamed), subset="language_name")
        return count_trigrams(examples, F.col("text"), once_per_text=True)


def top_score_index() -> Column:
    """The place of the first of the ``scores`` that equals their ``top``."""
    return F.expr(
        f"int(array_position(transform(scores, s -> s >= top - {SCORE_TIE_TOLERANCE}), true)) - 1"
    )


def predict_language(
    reviews: DataFrame, text: Column, model: TrigramModel, *columns: str
) -> DataFrame:
    """Each review's likeliest language, its ``score`` and its ``percentage`` of the likelihood of all languages.

    Of equal scores the first name wins. All three are null if the text has no trigram known to the model.
    """
    keys = ["review_id", *columns]
    return (
        model.score(reviews, keys, text)
        .withColumns(
            {
                "top": F.array_max("scores"),
                "languages": F.lit(model.labels).cast("array<string>"),
            }
        )
        .withColumn("best", top_score_index())
        .selectExpr(
            *keys,
            "get(languages, best) AS detected_language",
            "get(scores, best) AS score",
            "100 * exp(get(scores, best) - top) / aggregate(scores, 0D, (sum, s) -> sum + exp(s - top)) AS percentage",
        )
    )


class Reading(NamedTuple):
    """How a detector reads a review: how many characters of it, ``None`` for all, and whether case matters.

    With ``own_scripts_only`` it names no language for a text of which most letters are in no alphabet it knows.
    With ``words_only`` it reads all that stands between two words as one blank.
    """

    max_chars: int | None = DEFAULT_MAX_CHARS
    ignore_case: bool = True
    own_scripts_only: bool = False
    words_only: bool = False

    def excerpt(self) -> Column:
        """The part of ``review_text`` that is read."""
        return head("review_text", self.max_chars)

    def shorten(self, reviews: DataFrame) -> DataFrame:
        """The reviews with only that part of their text, so that no more than it is shuffled."""
        return reviews.withColumn("review_text", self.excerpt())

    def text(self) -> Column:
        """What trigrams are taken from. A lower-cased text is also padded, so that a single letter has a trigram."""
        text = (
            F.concat(F.lit(" "), F.lower(self.excerpt()), F.lit(" "))
            if self.ignore_case
            else self.excerpt()
        )
        return (
            F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ") if self.words_only else text
        )


TEXT_PREFIX = Reading()
CASE_SENSITIVE_PREFIX = Reading(ignore_case=False)
FULL_TEXT = Reading(max_chars=None)
FULL_TEXT_KNOWN_SCRIPTS = Reading(max_chars=None, own_scripts_only=True)
WORDS_ONLY = Reading(max_chars=None, words_only=True)


class LanguageDetector:
    """Names a language for every text that has a letter."""

    def __init__(self, counts: DataFrame, reading: Reading):
        self.model = TrigramModel(counts)
        self.reading = reading

    @classmethod
    def train(
        cls, examples: DataFrame, reading: Reading = TEXT_PREFIX
    ) -> "LanguageDetector":
        """A detector learned from labelled reviews. It lasts for this application; ``jobs.enrich`` saves one."""
        return cls(materialize(count_trigrams(examples, reading.text())), reading)

    @property
    def refuses(self) -> bool:
        """Whether a text with letters that gets no language is in an unlearned one, and should stay pending."""
        return False

    def settings(self) -> dict[str, object]:
        """All that must be saved beside the model."""
        return self.reading._asdict()

    @cached_property
    def _is_readable(self) -> Column:
        text = self.reading.text()
        if not (self.reading.own_scripts_only and self.model.labels):
            return has_letter(text)
        known = "".join(f"\\x{{{ord(letter):x}}}" for letter in self.model.alphabet())
        foreign = F.regexp_replace(text, f"[\\P{{L}}{known}]+", "")
        return has_letter(text) & (
            2 * F.length(foreign) <= F.length(F.regexp_replace(text, r"\P{L}+", ""))
        )

    def detect(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """review_id, ``columns``, detected_language and certainty_percentage for each review.

        Both are null if the text has no letter or nothing was learned. A text in which nothing is familiar
        gets the commonest language with a certainty of 0.
        """
        readable = reviews.withColumn("readable", self._is_readable)
        scored = predict_language(
            readable, self.reading.text(), self.model, *columns, "readable"
        )
        return scored.withColumn(
            "language", F.coalesce("detected_language", F.lit(self.model.commonest))
        ).selectExpr(
            "review_id",
            *columns,
            "IF(readable, language, NULL) AS detected_language",
            "IF(readable AND language IS NOT NULL, int(round(coalesce(percentage, 0))), NULL) AS certainty_percentage",
        )


def predict_held_out(
    reviews: DataFrame, tags: DataFrame, held_out: Column
) -> DataFrame:
    """The stored and the detected language of the ``held_out`` reviews, by a detector trained on the others."""
    examples = get_labelled_reviews(
        reviews.filter(has_letter(TEXT_PREFIX.excerpt())), tags
    )
    detections = LanguageDetector.train(examples.filter(~held_out)).detect(
        examples.filter(held_out), "language_name"
    )
    return detections.withColumnRenamed("language_name", "stored_language")


def compute_confusion_matrix(detections: DataFrame) -> DataFrame:
    """How many reviews of each stored language were detected as each language."""
    named = detections.fillna({"detected_language": "unknown"})
    return named.groupBy("stored_language", "detected_language").agg(
        F.expr("count(*) AS reviews")
    )


def compute_accuracy(detections: DataFrame) -> DataFrame:
    """Per stored language: its reviews and the share of them that were detected as it."""
    hits = "avg(int(detected_language <=> stored_language)) AS accuracy"
    return detections.groupBy("stored_language").agg(
        F.expr("count(*) AS reviews"), F.expr(hits)
    )


def find_suspect_tags(
    reviews: DataFrame, tags: DataFrame, min_certainty: int = 99
) -> DataFrame:
    """The tags that name a language which the review's whole text clearly contradicts.

    The tagged reviews are split in two by their text and each half is judged by a detector trained on the
    other, so a wrong tag cannot vouch for itself and equal texts get equal suggestions.
    """
    claims = tags.filter("detected_language IS NOT NULL")
    examples = get_labelled_reviews(reviews, claims)
    halves = [
        examples.filter("xxhash64(review_text) < 0"),
        examples.filter("xxhash64(review_text) >= 0"),
    ]
    trainings = [partial(LanguageDetector.train, half, FULL_TEXT) for half in halves]
    detectors = run_in_parallel(reviews.sparkSession, *trainings)
    opinions = union_all(
        detector.detect(half) for detector, half in zip(detectors, reversed(halves))
    )
    claims = claims.selectExpr(
        "tag_id", "review_id", "detected_language AS stored_language"
    )
    return (
        lookup_join(claims, opinions, ["review_id"], "inner")
        .filter(
            f"detected_language <> stored_language AND certainty_percentage >= {min_certainty}"
        )
        .selectExpr(
            *claims.columns,
            "detected_language AS suggested_language",
            "certainty_percentage",
        )
    )
