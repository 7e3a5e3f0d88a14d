"""Unsupervised language discovery: cluster untagged reviews by their trigram distributions.

A detector trained on out-of-domain text cannot tell whether a single short review is in a known language or a closely
related one, but hundreds of reviews together are unambiguous. Reviews are therefore clustered without labels first.
Each cluster is then named as a whole, from a few tags or a reference corpus, or is left unnamed.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.batched import register_pickle_by_value
from productlake.functions.text import has_letter
from productlake.operators.keyed import union_all
from productlake.operators.languages import (
    WORDS_ONLY,
    LanguageDetector,
    TrigramModel,
    predict_language,
    count_trigrams,
)
from productlake.sources.files import Scratch, materialize

UNNAMED_LABEL_PREFIX = "unnamed-"
DEFAULT_NUM_CLUSTERS = 32
WARMUP_ITERATIONS = 3
MERGE_ITERATIONS = 3

# Two review clusters in the same language have a similarity of at least 0.8; closely related languages score about 0.6.
SAME_LANGUAGE_THRESHOLD = 0.72
# A corpus is out of domain, so its similarity is lower. A match must also score close to the corpus's median match.
MIN_CORPUS_SIMILARITY = 0.4
MIN_RELATIVE_SIMILARITY = 0.8
MIN_VOTES = 3


class GroupDetector(LanguageDetector):
    """A detector that assigns each full text to a cluster and abstains if that cluster is still unnamed."""

    reading = WORDS_ONLY

    def __init__(self, counts: DataFrame):
        # An unseen trigram gets the same penalty in every cluster, so a large cluster cannot absorb a rare language.
        self.model = TrigramModel(counts, smoothing=lambda share: share)

    @classmethod
    def discover(
        cls, reviews: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
    ) -> "GroupDetector":
        """Cluster reviews by language, labelling the clusters ``unnamed-1``, ``unnamed-2``, ... by descending size.

        Texts are first hashed into ``num_clusters`` clusters, which should allow several per language. Each iteration
        reassigns texts to their most likely cluster, and the final iterations merge clusters of the same language. Two
        halves of the data alternate between training and reassignment, so no text biases its own assignment. Texts are
        normalized and materialized once, and each iteration scans the result once.
        """
        normalized = reviews.filter(has_letter("review_text")).select(
            "review_id",
            WORDS_ONLY.text().alias("words"),
            F.expr(f"string(pmod(xxhash64(review_text), {num_clusters})) AS lot"),
            F.expr("int(xxhash64(review_text) >= 0) AS half"),
        )
        with Scratch(reviews.sparkSession) as scratch:
            texts = scratch.hold(normalized)
            words = F.col("words")
            splits = cycle([texts.filter("half = 0"), texts.filter("half = 1")])
            initial_assignments = next(splits).withColumnRenamed("lot", "language_name")
            detector = cls(
                materialize(
                    count_trigrams(initial_assignments, words, once_per_text=True)
                )
            )
            for iteration, split_df in enumerate(
                [*islice(splits, WARMUP_ITERATIONS + MERGE_ITERATIONS - 1), texts]
            ):
                label_map = (
                    _merge_similar_clusters(detector.model)
                    if iteration >= WARMUP_ITERATIONS
                    else {}
                )
                detector = cls(
                    materialize(detector.model.recounted(split_df, words, label_map))
                )
        return detector

    @property
    def refuses(self) -> bool:
        return True

    def settings(self) -> dict[str, object]:
        return {**super().settings(), "of_groups": True}

    def grouped(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """Return review_id, ``columns``, ``language_group`` and its ``percentage`` (null if no trigram is known)."""
        scored = predict_language(reviews, WORDS_ONLY.text(), self.model, *columns)
        return scored.withColumnRenamed("detected_language", "language_group").drop(
            "score"
        )

    def detect(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """See ``LanguageDetector.detect``. On abstention, the language is null even though the text has letters."""
        is_named = ~F.col("language_group").startswith(UNNAMED_LABEL_PREFIX)
        return self.grouped(reviews, *columns).select(
            "review_id",
            *columns,
            F.when(is_named, F.col("language_group")).alias("detected_language"),
            F.when(is_named, F.round("percentage").cast("int")).alias(
                "certainty_percentage"
            ),
        )

    def samples(self, reviews: DataFrame, per_cluster: int) -> DataFrame:
        """Sample high-certainty reviews from each unnamed cluster as (language_group, review_id, review_text)."""
        unnamed = self.grouped(reviews, "review_text").filter(
            F.col("language_group").startswith(UNNAMED_LABEL_PREFIX)
        )
        rank_expr = "row_number() OVER (PARTITION BY language_group ORDER BY round(percentage) DESC, xxhash64(review_id))"
        sampled = unnamed.withColumn("place", F.expr(rank_expr)).filter(
            F.col("place") <= per_cluster
        )
        return sampled.select("language_group", "review_id", "review_text")

    def named_by(self, examples: DataFrame) -> "GroupDetector":
        """Name each unnamed cluster by majority vote of its labelled reviews, if the winner has ``MIN_VOTES`` votes."""
        votes = (
            self.grouped(examples, "language_name")
            .groupBy("language_group", "language_name")
            .count()
        )
        top_votes = (
            votes.filter(F.col("language_group").startswith(UNNAMED_LABEL_PREFIX))
            .groupBy("language_group")
            .agg(
                F.expr("max_by(language_name, count) AS language_name"),
                F.expr(
                    f"max(count) >= {MIN_VOTES} AND 2 * max(count) > sum(count) AS is_clear"
                ),
            )
        )
        return self._renamed(
            dict(top_votes.filter("is_clear").drop("is_clear").collect())
        )

    def named_like(self, corpus: TrigramModel) -> "GroupDetector":
        """Name unnamed clusters after their mutual best corpus match, if similar enough to be the same language."""
        clusters = self.model.labels
        num_clusters = len(self.model.labels)
        if not (clusters and corpus.labels):
            return self
        similarity = compute_label_similarity(self.model, corpus)[
            :num_clusters, num_clusters:
        ]
        is_match = (similarity == similarity.max(axis=0)) & (
            similarity == similarity.max(axis=1, keepdims=True)
        )
        threshold = max(
            MIN_CORPUS_SIMILARITY,
            MIN_RELATIVE_SIMILARITY * np.median(similarity[is_match]),
        )
        label_map = {
            clusters[i]: corpus.labels[j]
            for i, j in np.argwhere(is_match & (similarity >= threshold))
        }
        return self._renamed(
            {
                old: new
                for old, new in label_map.items()
                if old.startswith(UNNAMED_LABEL_PREFIX)
            }
        )

    def _renamed(self, label_map: Mapping[str, str]) -> "GroupDetector":
        if not label_map:
            return self
        grouped_counts = _relabel(
            self.model.counts, "language_name", label_map
        ).groupBy("language_name", "trigram")
        return GroupDetector(
            materialize(grouped_counts.agg(F.expr("sum(occurrences) AS occurrences")))
        )


def compute_label_similarity(*models: TrigramModel) -> np.ndarray:
    """Return pairwise Bhattacharyya coefficients (0 to 1) of the trigram distributions of all labels, in order."""
    *offsets, size = np.cumsum([0, *(len(model.labels) for model in models)]).tolist()
    indexed_counts = union_all(
        model.counts.withColumn(
            "place",
            F.array_position(F.lit(model.labels), F.col("language_name")) + offset - 1,
        )
        for model, offset in zip(models, offsets)
    )
    vectors = (
        indexed_counts.groupBy("trigram")
        .agg(F.expr("collect_list(struct(place, sqrt(occurrences)))"))
        .drop("trigram")
    )
    compute_products = register_pickle_by_value(_products)
    partial_sums = vectors.mapInArrow(
        lambda batches: compute_products(batches, size), "cell long, product double"
    )
    gram_matrix = (
        partial_sums.groupBy("cell")
        .sum("product")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(size, size)
    )
    return gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )


def _products(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for (vectors,) in (batch.columns for batch in batches):
        sqrt_counts, (label_indices, values) = (
            np.zeros((len(vectors), size)),
            pc.list_flatten(vectors).flatten(),
        )
        sqrt_counts[pc.list_parent_indices(vectors), label_indices] = values
        yield pa.record_batch(
            {
                "cell": np.arange(size * size),
                "product": (sqrt_counts.T @ sqrt_counts).ravel(),
            }
        )


def _merge_similar_clusters(model: TrigramModel) -> dict[str, str]:
    """Map each cluster to a new label, with one label per connected component of the similarity graph."""
    if not model.labels:
        return {}
    is_similar, components = compute_label_similarity(
        model
    ) >= SAME_LANGUAGE_THRESHOLD, np.arange(len(model.labels))
    for _ in model.labels:
        components = np.where(is_similar, components, len(components)).min(axis=1)
    sizes = Counter()
    for component, total in zip(components, model.totals.values()):
        sizes[component] += total
    names = {
        component: f"{UNNAMED_LABEL_PREFIX}{rank}"
        for rank, (component, _) in enumerate(sizes.most_common(), 1)
    }
    return {
        label: names[component] for label, component in zip(model.labels, components)
    }


def _relabel(df: DataFrame, column: str, label_map: Mapping[str, str]) -> DataFrame:
    return df.replace(dict(label_map), subset=column) if label_map else df
