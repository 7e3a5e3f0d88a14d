"""Language detection with certainty scores calibrated on a labelled holdout set.

Naive Bayes always predicts a known language, nearly always with 100% certainty. Two metrics correct for this:

- The *margin* is the log likelihood difference between the top two languages. A temperature and a ceiling are
  fitted so that the certainty matches the observed accuracy at that margin.
- The *familiarity* measures how frequent a text's trigrams are in the top language, relative to a typical text in it.
  An unseen language can have a large margin, such as Portuguese classified as Spanish, but has low familiarity.
"""

from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.functions.text import has_letter
from productlake.operators.bayes import BROADCAST_BYTES
from productlake.operators.keyed import union_all
from productlake.operators.languages import (
    WORDS_ONLY,
    LanguageDetector,
    TrigramModel,
    top_score_index,
    count_trigrams,
)
from productlake.session import run_in_parallel
from productlake.sources.files import materialize

HOLDOUT_MODULUS = 4
DEFAULT_ABSTENTION_RATE = 0.05
# A language with very few examples fits its mislabelled ones as well as its correct ones. To keep it from accepting
# such texts, each language's familiarity baseline is floored at this fraction of the overall baseline.
MIN_FAMILIARITY_BASELINE = 0.5

# Holdout texts are binned by both metrics, so the data collected to the driver does not grow with the holdout size.
MAX_MARGIN, MARGIN_STEP = 200, 0.5
MAX_FAMILIARITY, FAMILIARITY_STEP = 1, 0.01
TEMPERATURES = 2 ** np.arange(0, 6, 0.125)
CEILINGS = 1 - np.geomspace(0.001, 0.99, 200)

# Bonferroni correction: a false positive rate of 0.5% per band gives 5% across the ten bands of an audit.
AUDIT_Z_SCORE = 2.807


class Calibration(NamedTuple):
    """The probability that a prediction is correct, as a logistic function of the margin saturating at ``ceiling``.

    The ceiling accounts for label noise: even unambiguous texts do not always match their labels.
    """

    temperature: float
    ceiling: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, correct: np.ndarray, incorrect: np.ndarray
    ) -> "Calibration":
        """Fit by maximum likelihood to correct and incorrect counts per margin, adding one of each as a prior."""
        bins, bin_indices = np.unique(
            np.append(margins, MAX_MARGIN), return_inverse=True
        )
        correct, incorrect = (
            np.bincount(bin_indices, np.append(counts, 1))
            for counts in (correct, incorrect)
        )
        probabilities = CEILINGS[:, None] / (
            1 + np.exp(-bins / TEMPERATURES[:, None, None])
        )
        log_likelihoods = (
            np.log(probabilities) @ correct + np.log1p(-probabilities) @ incorrect
        )
        temperature_idx, ceiling_idx = np.unravel_index(
            log_likelihoods.argmax(), log_likelihoods.shape
        )
        return cls(float(TEMPERATURES[temperature_idx]), float(CEILINGS[ceiling_idx]))

    def percentage(self, margin: Column) -> Column:
        """Return the calibrated probability as an integer percentage."""
        return F.round(
            100 * self.ceiling / (1 + F.exp(-margin / self.temperature))
        ).cast("int")


class EvidenceModel(TrigramModel):
    """A trigram model that computes margin and familiarity from trigram document frequencies.

    Each language gets a second score, the sum of the log document frequencies. A trigram seen in only one text adds
    nothing to it, so a single mislabelled review cannot make its true language look familiar.
    """

    def __init__(self, counts: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        super().__init__(counts, broadcast_bytes // 2)

    def weights(self) -> DataFrame:
        log_count_exprs = (
            f"ln(greatest(round(exp(weight_{index}) * {total + self.vocabulary}) - 1, 1)) "
            f"AS weight_{len(self.labels) + index}"
            for index, total in enumerate(self.totals.values())
        )
        return super().weights().selectExpr("*", *log_count_exprs)

    @cached_property
    def _typical(self) -> list[float]:
        """The familiarity baseline per language: the mean leave-one-out log count of its training trigrams."""
        leave_one_out_sum = F.expr(
            "sum(occurrences * ln(greatest(occurrences - 1, 1)))"
        )
        log_count_sums = dict(
            self.counts.groupBy("language_name").agg(leave_one_out_sum).collect()
        )
        min_baseline = (
            MIN_FAMILIARITY_BASELINE
            * sum(log_count_sums.values())
            / max(sum(self.totals.values()), 1)
        )
        return [
            max(log_count_sums[language] / total, min_baseline)
            for language, total in self.totals.items()
        ]

    def evidence(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` plus ``language``, ``margin`` and ``familiarity`` (null if no trigram is known)."""
        num_labels = len(self.labels)
        text = WORDS_ONLY.text()
        with_trigram_count = reviews.withColumn("trigrams", F.length(text) - 2)
        scored = self.score(
            with_trigram_count, [*columns, "trigrams"], text
        ).withColumns(
            {
                "log_counts": F.slice("scores", num_labels + 1, num_labels),
                "scores": F.slice("scores", 1, num_labels),
            }
        )
        ranked = scored.withColumn("top", F.array_max("scores")).withColumn(
            "best", top_score_index()
        )

        def get_top_value(values: list, sql_type: str = "double") -> Column:
            return F.get(F.lit(values).cast(f"array<{sql_type}>"), "best")

        margin = F.expr(
            f"IF(top IS NULL, NULL, least(top - get(sort_array(scores, false), 1), {MAX_MARGIN}))"
        )
        return ranked.select(
            *columns,
            get_top_value(self.labels, "string").alias("language"),
            margin.alias("margin"),
            F.try_divide(
                F.get("log_counts", "best"),
                F.col("trigrams") * get_top_value(self._typical),
            ).alias("familiarity"),
        )


class CalibratedDetector(LanguageDetector):
    """A full-text detector with calibrated certainty that abstains on unseen languages given ``min_familiarity``."""

    reading = WORDS_ONLY

    def __init__(
        self,
        model: EvidenceModel,
        calibration: Calibration,
        min_familiarity: float | None,
    ):
        self.model = model
        self.calibration = calibration
        self.min_familiarity = min_familiarity

    @classmethod
    def train(
        cls, examples: DataFrame, abstention_rate: float | None = None
    ) -> "CalibratedDetector":
        """Train on 75% of the labelled reviews and calibrate on the rest. Duplicate texts land in the same split.

        ``abstention_rate`` is the fraction of known-language texts that may be rejected as unknown. Fitting the
        threshold needs no examples of other languages. If all examples land in the holdout, they also train the model.
        """
        is_holdout = F.expr(f"pmod(xxhash64(review_text), {HOLDOUT_MODULUS}) = 0")
        for train_df in (examples.filter(~is_holdout), examples):
            model = EvidenceModel(
                materialize(
                    count_trigrams(train_df, WORDS_ONLY.text(), once_per_text=True)
                )
            )
            if model.labels:
                break
        predictions = model.evidence(
            examples.filter(is_holdout), "language_name"
        ).filter("language IS NOT NULL")
        histogram = predictions.groupBy(
            F.expr(f"round(margin / {MARGIN_STEP}D) * {MARGIN_STEP}D"),
            F.expr(
                f"floor(least(familiarity, {MAX_FAMILIARITY}) / {FAMILIARITY_STEP}D) * {FAMILIARITY_STEP}D"
            ),
        ).agg(
            F.expr("count_if(language = language_name)"),
            F.expr("count_if(language <> language_name)"),
        )
        margins, familiarities, correct, incorrect = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        threshold = (
            None
            if abstention_rate is None
            else weighted_quantile(familiarities, correct, abstention_rate)
        )
        return cls(model, Calibration.fit(margins, correct, incorrect), threshold)

    @property
    def refuses(self) -> bool:
        return self.min_familiarity is not None

    def settings(self) -> dict[str, object]:
        return {
            **super().settings(),
            **self.calibration._asdict(),
            "min_familiarity": self.min_familiarity,
        }

    def detect(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """See ``LanguageDetector.detect``. On abstention, the language is null even though the text has letters."""
        predictions = self.model.evidence(
            reviews.withColumn("readable", has_letter("review_text")),
            "review_id",
            *columns,
            "readable",
        )
        if self.refuses:
            language = F.expr(
                f"IF(familiarity < {self.min_familiarity}D, NULL, language)"
            )
        else:
            language = F.coalesce("language", F.lit(self.model.commonest))
        certainty = F.coalesce(self.calibration.percentage(F.col("margin")), F.lit(0))
        return predictions.withColumn(
            "detected_language", F.when(F.col("readable"), language)
        ).select(
            "review_id",
            *columns,
            "detected_language",
            F.when(F.isnotnull("detected_language"), certainty).alias(
                "certainty_percentage"
            ),
        )


def weighted_quantile(values: np.ndarray, counts: np.ndarray, quantile: float) -> float:
    """Return the largest value with at most ``quantile`` of the total count below it, or 0 if the total is zero."""
    order = np.argsort(values)
    exceeds_quantile = np.cumsum(counts[order]) > quantile * counts.sum()
    return float(values[order][exceeds_quantile][0]) if exceeds_quantile.any() else 0.0


def cross_validate(examples: DataFrame, num_folds: int) -> DataFrame:
    """Return each labelled review's ``stored_language`` and its out-of-fold prediction.

    Folds are assigned by review_id. The examples are scanned several times, so they should be materialized.
    """
    fold_filters = [
        F.expr(f"pmod(review_id, {num_folds}) = {fold}") for fold in range(num_folds)
    ]
    training_jobs = (
        partial(CalibratedDetector.train, examples.filter(~in_fold))
        for in_fold in fold_filters
    )
    detectors = run_in_parallel(examples.sparkSession, *training_jobs)
    detections = (
        detector.detect(examples.filter(in_fold), "language_name")
        for detector, in_fold in zip(detectors, fold_filters)
    )
    return union_all(detections).withColumnRenamed("language_name", "stored_language")


def certainty_bands(detections: DataFrame) -> DataFrame:
    """Return review count, mean certainty and accuracy per ten-point certainty band. The top band includes 100."""
    by_band = detections.filter("certainty_percentage IS NOT NULL").groupBy(
        F.expr("int(least(certainty_percentage DIV 10, 9) * 10) AS band_from")
    )
    return by_band.agg(
        F.expr("count(*) AS reviews"),
        F.expr("avg(certainty_percentage) AS mean_certainty"),
        F.expr(
            "100 * avg(int(detected_language = stored_language)) AS percentage_right"
        ),
    )


def audit_certainty_bands(detections: DataFrame) -> DataFrame:
    """Return ``certainty_bands`` with the Wilson interval of each band's accuracy, from ``at_least`` to ``at_most``.

    ``finding`` marks the band's mean certainty as ``too_high``, ``too_low`` or, within the interval, ``plausible``.
    """
    accuracy = F.col("percentage_right") / 100
    z2_over_n = AUDIT_Z_SCORE**2 / F.col("reviews")
    spread = F.sqrt(z2_over_n * accuracy * (1 - accuracy) + z2_over_n * z2_over_n / 4)
    lower, upper = (
        F.round(100 * (accuracy + z2_over_n / 2 + sign * spread) / (1 + z2_over_n), 6)
        for sign in (-1, 1)
    )
    finding = """CASE WHEN mean_certainty > at_most THEN 'too_high' WHEN mean_certainty < at_least THEN 'too_low'
        ELSE 'plausible' END AS finding"""
    return (
        certainty_bands(detections)
        .withColumns(dict(at_least=lower, at_most=upper))
        .selectExpr("*", finding)
    )
