"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Abusive text often names its target, so a naive classifier learns identity terms as toxicity signals and rejects
neutral texts that contain them. Training therefore swaps the identity terms in labelled sentences and penalises
any change in score (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.llm.arrays import iter_slices
from productlake.llm.expressions import text_or_empty
from productlake.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from productlake.llm.paired_logistic import SparseEntries, fit, sigmoid
from productlake.llm.words import TokenizedTexts
from productlake.llm.workspace import Workspace

STEM_LENGTHS = (4, 5, 6, 7)
PREFILTER_BITS = 21
MIN_TOXIC_EXAMPLES = 2
MIN_RATE_RATIO = 3.0
PAIRS_PER_BATCH = 2_048
FEATURES_AT_ONCE = 4_096
MODEL_SCHEMA = "features array<long>, weights array<double>, bias double"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for ``train_toxicity``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Every feature that is much more
    frequent in toxic documents is a candidate, and the ``lasso`` penalty selects among them. ``pairing`` weights a
    sentence's mean squared logit difference over ``swaps`` counterfactuals relative to one example's loss; 0
    disables this penalty.
    """

    max_examples: int = 30_000
    lasso: float = 0.5
    ridge: float = 0.02
    pairing: float = 2.0
    swaps: int = 4
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _extract_features(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return row indices and hashes of unigrams, bigrams and stems. Stems generalise to unseen word forms."""
    tokens = TokenizedTexts(texts)
    feature_groups = [
        (tokens.rows, tokens.hashes),
        tokens.shingles(2),
        *(tokens.stems(length) for length in STEM_LENGTHS),
    ]
    return [(rows, hashes.view(np.int64)) for rows, hashes in feature_groups]


class Vocabulary:
    """Sorted feature hashes, with a bitmap prefilter that rejects most unknown hashes without a binary search."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._sieve = np.zeros(2**PREFILTER_BITS, bool)
        self._sieve[features >> (64 - PREFILTER_BITS)] = True

    def encode(self, texts: Sequence[str]) -> SparseEntries:
        """Encode texts as a sparse text-by-feature matrix of 1 + log(term frequency)."""
        flat_indices = []
        num_columns = max(len(self.features), 1)
        for rows, hashes in _extract_features(texts):
            candidates = np.flatnonzero(self._sieve[hashes >> (64 - PREFILTER_BITS)])
            columns = np.searchsorted(self.features, hashes[candidates]) % num_columns
            flat_indices.append(
                (rows[candidates] * num_columns + columns)[
                    self.features[columns] == hashes[candidates]
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return SparseEntries(
            flat_indices // num_columns, flat_indices % num_columns, 1 + np.log(counts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with only positive weights, so adding benign text cannot mask an abusive passage."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts get the minimum score."""

        def toxicity(texts: pa.Array) -> pa.Array:
            vocabulary = Vocabulary(self.features)
            logits = np.full(len(texts), self.bias)
            for chunk in iter_slices(texts):
                rows, columns, values = vocabulary.encode(texts[chunk].to_pylist())
                logits[chunk] += np.bincount(
                    rows, self.weights[columns] * values, chunk.stop - chunk.start
                )
            return pa.array(sigmoid(logits))

        # The UDF is deterministic. The flag only stops Catalyst from duplicating the call in downstream filters.
        return F.arrow_udf(toxicity, "double").asNondeterministic()(text_or_empty(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        row = self.features.tolist(), self.weights.tolist(), self.bias
        spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        features, weights, bias = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        return cls(np.array(features, np.int64), np.array(weights), bias)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full texts of ``docs (doc_id, text)``, using the 0/1 ``labels (doc_id, toxic)``.

    Rows with a null id or label are ignored, and null texts are treated as empty. Duplicate texts are merged into
    one example with their mean label. Ties between features are broken by the lower hash. With no training examples,
    such as for empty input, every text scores 0.5. Other columns are ignored.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("double")).dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        config.max_examples
    )
    labelled_docs = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        labelled_docs.groupBy("text")
        .agg(F.avg("toxic").alias("label"))
        .withColumn("example", F.xxhash64("text"))
    )
    with Workspace(spark) as workspace:
        examples = workspace.hold(
            examples.repartition(2 * spark.sparkContext.defaultParallelism)
        )
        label_table = examples.select("example", "label").toArrow().sort_by("example")
        ids = label_table["example"].to_numpy()
        targets = label_table["label"].to_numpy()
        features = _select_discriminative_features(
            examples, _find_common_toxic_features(examples), targets
        )
        feature_matrix = workspace.hold(_inputs(examples, ids, features))
        pairing = workspace.hold(_build_pair_penalty_matrix(examples, features, config))
        columns, weights, bias = _fit_on_working_sets(
            feature_matrix, targets, pairing, config
        )
    return ToxicityModel(features[columns], weights, bias)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold. A model with no features keeps all rows."""
    return docs.filter(model.score("text") < threshold) if len(model.features) else docs


def _fit_on_working_sets(
    feature_matrix: DataFrame,
    targets: np.ndarray,
    pairing: DataFrame,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the optimal model over all features and return its active columns, their weights and the bias.

    Both matrices stay distributed. Spark computes the gradient for every feature, and only the columns that would
    improve the model are collected to the driver, steepest first. Fitting stops when no such column remains.
    """
    columns = np.empty(0, np.int64)
    weights = np.empty(0)
    feature_entries = penalty_entries = SparseEntries(columns, columns, weights)
    while True:
        weights, bias = fit(
            feature_entries,
            targets,
            penalty_entries,
            len(columns),
            config.lasso,
            config.ridge,
        )
        residuals = targets - sigmoid(
            bias
            + np.bincount(
                feature_entries.rows,
                feature_entries.values * weights[feature_entries.columns],
                len(targets),
            )
        )
        gradient_terms = _scale_rows(
            feature_matrix, np.arange(len(targets)), residuals
        ).union(_scale_rows(pairing, columns, -weights))
        gains = (
            gradient_terms.filter(~_is_in("columns", columns))
            .groupBy("columns")
            .agg(_exact_sum().alias("gain"))
        )
        candidates = gains.filter(F.col("gain") > config.lasso).orderBy(
            F.desc("gain"), "columns"
        )
        if not len(
            new_columns := candidates.limit(FEATURES_AT_ONCE)
            .toArrow()["columns"]
            .to_numpy()
        ):
            return columns[weights > 0], weights[weights > 0], bias
        columns = np.union1d(columns, new_columns)
        feature_entries = _collect_entries(
            feature_matrix.filter(_is_in("columns", columns))
        )
        feature_entries = feature_entries._replace(
            columns=np.searchsorted(columns, feature_entries.columns)
        )
        *penalty_indices, penalty_values = _collect_entries(
            pairing.filter(_is_in("rows", columns) & _is_in("columns", columns))
        )
        penalty_entries = SparseEntries(
            *np.searchsorted(columns, penalty_indices), penalty_values
        )


def _scale_rows(matrix: DataFrame, rows: np.ndarray, factors: np.ndarray) -> DataFrame:
    """Return the given rows' entries scaled by their row's factor. There is at most one per example or weight."""
    factors_df = matrix.sparkSession.createDataFrame(
        pa.table({"rows": rows, "factor": factors})
    )
    return matrix.join(F.broadcast(factors_df), "rows").selectExpr(
        "`columns`", "`values` * factor AS `values`"
    )


def _is_in(column: str, values: np.ndarray) -> Column:
    return F.expr(f"`{column}` IN ({', '.join(map(str, [-1, *values]))})")


def _exact_sum() -> Column:
    """Sum ``values`` as decimals so that the result does not depend on row order."""
    return F.sum(F.col("values").cast("decimal(18,6)")).cast("double")


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in iter_slices(batch["text"]))


def _find_common_toxic_features(examples: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            for rows, hashes in _extract_features(batch["text"].to_pylist()):
                features, feature_indices = np.unique(hashes, return_inverse=True)
                flat_indices, _ = np.unique(
                    feature_indices * len(batch) + rows, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": features,
                        "examples": np.bincount(flat_indices // len(batch)),
                    }
                )

    counts = examples.filter("label >= 0.5").mapInArrow(
        count_document_frequencies, "feature long, examples long"
    )
    totals = counts.groupBy("feature").agg(F.sum("examples").alias("examples"))
    return _collect_features(totals.filter(F.col("examples") >= MIN_TOXIC_EXAMPLES))


def _select_discriminative_features(
    examples: DataFrame, candidates: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the candidates that are at least ``MIN_RATE_RATIO`` times as frequent in toxic as in clean examples."""

    def sum_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(candidates)
        sums = np.zeros((2, len(candidates)), np.int64)
        for batch in _slice_batches(batches):
            rows, columns, values = vocabulary.encode(batch["text"].to_pylist())
            is_toxic = (batch["label"].to_numpy() >= 0.5).astype(int)
            # Accumulate integer hundredths so that the sums do not depend on row order.
            np.add.at(sums, (is_toxic[rows], columns), (100 * values).astype(np.int64))
        (seen,) = sums.any(axis=0).nonzero()
        yield pa.record_batch(
            {
                "feature": candidates[seen],
                "clean": sums[0, seen],
                "toxic": sums[1, seen],
            }
        )

    by_feature = examples.mapInArrow(
        sum_by_class, "feature long, clean long, toxic long"
    ).groupBy("feature")
    toxic_total = F.sum("toxic") / 100
    clean_total = F.sum("clean") / 100
    prior_odds = float((np.sum(targets >= 0.5) + 1) / (np.sum(targets < 0.5) + 1))
    rate_ratio = (toxic_total + prior_odds) / (clean_total + 1) / prior_odds
    return _collect_features(
        by_feature.agg(rate_ratio.alias("ratio")).filter(
            F.col("ratio") >= MIN_RATE_RATIO
        )
    )


def _collect_features(features: DataFrame) -> np.ndarray:
    return np.sort(features.select("feature").toArrow()["feature"].to_numpy())


def _inputs(examples: DataFrame, ids: np.ndarray, features: np.ndarray) -> DataFrame:
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(features)
        for batch in _slice_batches(batches):
            entries = vocabulary.encode(batch["text"].to_pylist())
            example_indices = np.searchsorted(ids, batch["example"].to_numpy())
            yield pa.record_batch(
                entries._replace(rows=example_indices[entries.rows])._asdict()
            )

    return examples.mapInArrow(encode_batches, "rows long, columns long, values double")


def _build_pair_penalty_matrix(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Build ``M`` such that ``w^T M w`` is the weighted sum of squared logit differences over all counterfactuals."""
    identity_hashes = TokenizedTexts(
        [term for group in config.identity_terms for term in group]
    ).hashes

    def iter_counterfactual_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, str]]:
        for batch in _slice_batches(batches):
            texts = batch["text"].to_pylist()
            tokens = TokenizedTexts(texts)
            for row in np.unique(tokens.rows[np.isin(tokens.hashes, identity_hashes)]):
                yield from generate_counterfactuals(
                    texts[row], config.identity_terms, config.swaps
                )

    def compute_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(features)
        for pairs in batched(iter_counterfactual_pairs(batches), PAIRS_PER_BATCH):
            rows, columns, values = vocabulary.encode(
                [sentence for pair in pairs for sentence in pair]
            )
            signed_values = pa.table(
                {
                    "pair": rows // 2,
                    "rows": columns,
                    "change": np.where(rows % 2, -values, values),
                }
            )
            deltas = signed_values.group_by(["pair", "rows"]).aggregate(
                [("change", "sum")]
            )
            deltas = deltas.filter(deltas["change_sum"].to_numpy() != 0)
            joined = deltas.join(
                deltas.rename_columns({"rows": "columns", "change_sum": "other"}),
                "pair",
            )
            joined = joined.append_column(
                "values", [joined["change_sum"].to_numpy() * joined["other"].to_numpy()]
            )
            yield from joined.select(SparseEntries._fields).to_batches()

    by_entry = examples.mapInArrow(
        compute_outer_products, "rows long, columns long, values double"
    ).groupBy("rows", "columns")
    return by_entry.agg(
        (_exact_sum() * (config.pairing / config.swaps)).alias("values")
    )


def _collect_entries(matrix: DataFrame) -> SparseEntries:
    sorted_entries = matrix.toArrow().sort_by(
        [("rows", "ascending"), ("columns", "ascending")]
    )
    return SparseEntries(
        *(sorted_entries[name].to_numpy() for name in SparseEntries._fields)
    )
