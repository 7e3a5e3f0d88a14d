"""Use function words to distinguish unseen languages from related languages that the model was trained on.

Out-of-domain trigrams cannot do this: a Spanish model trained on an encyclopedia scores a short Portuguese review about
as high as a short Spanish one. Articles, pronouns and prepositions, however, are stable across domains. Each distinct
word in a text therefore votes for the languages that contain it, and a word with a letter that no trained language uses
votes for all unseen languages. The trigram prediction is kept unless an unseen language gets more votes.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join
from productlake.operators.languages import (
    FULL_TEXT_KNOWN_SCRIPTS,
    LanguageDetector,
    Reading,
)
from productlake.session import run_in_parallel
from productlake.sources.files import materialize

# Languages for which Spark ships a stop word list.
LISTED_LANGUAGES = (
    "danish dutch english finnish french german hungarian italian norwegian portuguese russian spanish swedish turkish"
).split()

# Minimum relative frequency of a frequent word. This caps each language at 1,000 frequent words.
MIN_WORD_FREQUENCY = 1e-3
# Below this token coverage (e.g. in scripts without spaces), a language's frequent words are uninformative.
MIN_COVERAGE = 0.2
# A stop word list matches a trained language if it contains a majority of the language's top N words.
TOP_WORDS = 10

WordLists = Mapping[str, Collection[str]]


def load_stop_words() -> WordLists:
    """Load Spark's default stop word lists, keyed by language."""
    return {
        name: StopWordsRemover.loadDefaultStopWords(name) for name in LISTED_LANGUAGES
    }


def tokenize_words(text: Column) -> Column:
    """Split the text into lowercase tokens of consecutive letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def find_frequent_words(examples: DataFrame, text: Column) -> DataFrame:
    """Return (language_name, word, share) for the frequent words in the ``text`` of labelled reviews."""
    words = examples.select(
        "language_name", F.explode(tokenize_words(text)).alias("word")
    )
    counts = words.groupBy("language_name", "word").agg(
        F.expr("count(*) AS occurrences")
    )
    totals = counts.groupBy("language_name").agg(F.expr("sum(occurrences) AS total"))
    frequencies = lookup_join(counts, totals, ["language_name"], "inner").withColumn(
        "share", F.expr("occurrences / total")
    )
    return frequencies.filter(F.col("share") >= MIN_WORD_FREQUENCY).select(
        "language_name", "word", "share"
    )


class FunctionWords(NamedTuple):
    """Function words of trained languages (``learned``) and of unseen languages with a stop word list (``rivals``)."""

    learned: dict[str, set[str]]
    rivals: dict[str, set[str]]

    @classmethod
    def match(
        cls, frequent_words: DataFrame, stop_word_lists: WordLists
    ) -> "FunctionWords":
        """Merge each language's frequent words with its stop word list, matched by word overlap rather than name."""
        frequencies_by_language = defaultdict(dict)
        for language, word, frequency in sorted(
            frequent_words.collect(), key=lambda row: (-row.share, row.word)
        ):
            frequencies_by_language[language][word] = frequency
        stop_word_lists = {
            name: set(words) for name, words in sorted(stop_word_lists.items())
        }
        trained_words = {}
        unseen_words = dict(stop_word_lists)
        for language, frequencies in frequencies_by_language.items():
            words, top_words = set(frequencies), set(list(frequencies)[:TOP_WORDS])
            candidates = [
                name
                for name, stop_words in stop_word_lists.items()
                if 2 * len(stop_words & top_words) > len(top_words)
            ]
            if candidates:
                best_match = max(
                    candidates,
                    key=lambda name: sum(
                        frequencies[word]
                        for word in frequencies
                        if word in stop_word_lists[name]
                    ),
                )
                words |= stop_word_lists[best_match]
                unseen_words.pop(best_match, None)
            if sum(frequencies.values()) >= MIN_COVERAGE:
                trained_words[language] = words
        return cls(trained_words, unseen_words)

    @classmethod
    def from_rows(cls, df: DataFrame) -> "FunctionWords":
        """Deserialize from a DataFrame produced by ``to_rows``."""
        rows = df.select("language_name", "is_learned", "words").collect()
        return cls(
            *(
                {
                    name: set(words)
                    for name, is_learned, words in rows
                    if is_learned == flag
                }
                for flag in (True, False)
            )
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize to a (language_name, is_learned, words) DataFrame with one row per language."""
        schema = pa.schema(
            dict(
                language_name=pa.string(),
                is_learned=pa.bool_(),
                words=pa.list_(pa.string()),
            )
        )
        rows = [
            dict(
                language_name=name,
                is_learned=word_lists is self.learned,
                words=sorted(words),
            )
            for word_lists in self
            for name, words in word_lists.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)

    def outvote(
        self, text: Column, language: Column, alphabet: Collection[str]
    ) -> Column:
        """Return whether any unseen language gets strictly more word votes than ``language``."""
        trained_pairs = [
            f"{name} {word}" for name, words in self.learned.items() for word in words
        ]
        known_letters = set(alphabet).union(
            " ", *(word for words in self.learned.values() for word in words)
        )
        unknown_letter_pattern = (
            "[^"
            + "".join(f"\\x{{{ord(letter):x}}}" for letter in sorted(known_letters))
            + "]"
        )
        # The empty list represents all unseen languages that have no stop word list.
        trained_languages = list(self.learned)
        unseen_word_lists = [[], *map(list, self.rivals.values())]

        def count_votes(token_lists: pa.Array, languages: pa.Array) -> pa.Array:
            words = pc.list_flatten(token_lists)
            row_indices = pc.list_parent_indices(token_lists).to_numpy()

            def is_in(values: pa.Array, value_set: list[str]) -> np.ndarray:
                return np.asarray(
                    pc.is_in(values, pa.array(value_set, values.type)), bool
                )

            def count_per_row(mask: np.ndarray) -> np.ndarray:
                return np.bincount(row_indices[mask], minlength=len(token_lists))

            predicted_pairs = pc.binary_join_element_wise(
                languages.take(row_indices), words, pa.scalar(" ", words.type)
            )
            has_unknown_letter = np.asarray(
                pc.match_substring_regex(words, unknown_letter_pattern), bool
            )
            max_unseen_votes = np.max(
                [
                    count_per_row(has_unknown_letter | is_in(words, stop_words))
                    for stop_words in unseen_word_lists
                ],
                axis=0,
            )
            return pa.array(
                is_in(languages, trained_languages)
                & (
                    max_unseen_votes
                    > count_per_row(is_in(predicted_pairs, trained_pairs))
                )
            )

        # The UDF is deterministic. The flag only stops Catalyst from duplicating the call in downstream filters.
        return F.arrow_udf(count_votes, "boolean").asNondeterministic()(
            F.array_distinct(tokenize_words(text)), language
        )


class VotingDetector(LanguageDetector):
    """Language detector for out-of-domain training corpora. Predictions that lose the function word vote become null.

    Each text is classified independently. With ``holds_back``, a review whose prediction is rejected stays pending
    instead of getting an empty tag.
    """

    def __init__(
        self,
        base_detector: LanguageDetector,
        words: FunctionWords,
        holds_back: bool = False,
    ):
        self.model = base_detector.model
        self.reading = base_detector.reading
        self.words = words
        self.holds_back = holds_back

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_options: Reading = FULL_TEXT_KNOWN_SCRIPTS,
        holds_back: bool = False,
        stop_word_lists: WordLists | None = None,
    ) -> "VotingDetector":
        """Learn trigrams and frequent words from all examples. ``stop_word_lists`` overrides Spark's default lists."""
        base_detector, frequent_words = run_in_parallel(
            examples.sparkSession,
            lambda: LanguageDetector.train(examples, text_options),
            lambda: materialize(find_frequent_words(examples, text_options.excerpt())),
        )
        return cls(
            base_detector,
            FunctionWords.match(
                frequent_words,
                load_stop_words() if stop_word_lists is None else stop_word_lists,
            ),
            holds_back,
        )

    @property
    def refuses(self) -> bool:
        return self.holds_back

    def settings(self) -> dict[str, object]:
        return {**super().settings(), "holds_back": self.holds_back}

    @cached_property
    def _is_outvoted(self) -> Column:
        if not self.words.learned:
            return F.lit(False)
        return self.words.outvote(
            self.reading.excerpt(), F.col("detected_language"), self.model.alphabet()
        )

    def detect(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """Run ``LanguageDetector.detect`` and null out rejected predictions. Counting votes adds no shuffle."""
        detections = super().detect(reviews, *dict.fromkeys([*columns, "review_text"]))
        tag_exprs = (
            f"IF(is_outvoted, NULL, {name}) AS {name}"
            for name in ("detected_language", "certainty_percentage")
        )
        return detections.withColumn("is_outvoted", self._is_outvoted).selectExpr(
            "review_id", *columns, *tag_exprs
        )
