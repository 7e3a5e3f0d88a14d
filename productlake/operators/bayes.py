"""Join-based Naive Bayes: score a table of feature arrays against a table of per-label feature counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join

MAX_LABELS_SETTING = "spark.productlake.maxLabels"
DEFAULT_MAX_LABELS = 1_000
BROADCAST_BYTES = 128 * 2**20
ROW_OVERHEAD_BYTES = 64

Smoothing = Callable[[float], float]


def add_one(share: float) -> float:
    """Return the Laplace (add-one) pseudocount, which is the same for every label."""
    return 1


class NaiveBayes:
    """A Naive Bayes model over ``counts`` of (label, feature, occurrences), which should be materialized.

    ``smoothing`` maps a label's share of all occurrences to the pseudocount added to each of its
    features. At most ``broadcast_bytes`` of the model is broadcast to the executors.

    Every row gets one score per label, so exceeding ``MAX_LABELS_SETTING`` raises a ValueError. This guards against
    mistakes such as passing an ID column as the label.
    """

    def __init__(
        self,
        counts: DataFrame,
        smoothing: Smoothing = add_one,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self._counts = counts
        max_labels = int(
            counts.sparkSession.conf.get(MAX_LABELS_SETTING, str(DEFAULT_MAX_LABELS))
        )
        # One row per label with its total, plus a null-label row with the distinct feature count.
        totals = dict(
            counts.groupingSets([["label"], ["feature"]], "label", "feature")
            .agg(F.expr("sum(occurrences) AS occurrences"))
            .groupBy("label")
            .agg(F.expr("sum(IF(label IS NULL, 1, occurrences))"))
            .orderBy("label")
            .take(max_labels + 2)
        )
        self.vocabulary = totals.pop(None, 0)
        if len(totals) > max_labels:
            raise ValueError(
                f"The training data has over {max_labels} labels; raise {MAX_LABELS_SETTING}."
            )
        self.totals = totals
        self.labels = list(totals)
        self.added = [
            float(smoothing(total / sum(totals.values()))) for total in totals.values()
        ]
        self.commonest = max(totals, key=totals.get, default=None)
        self._capacity = max(
            broadcast_bytes // (8 * len(self.labels) + ROW_OVERHEAD_BYTES), 1
        )
        self.fits_broadcast = self.vocabulary <= self._capacity

    def weights(self) -> DataFrame:
        """Return one row per feature with its frequency and its log probability under each label as ``weight_<n>``."""
        agg_exprs = [F.expr("sum(occurrences) AS frequency")]
        for index, (total, alpha) in enumerate(zip(self.totals.values(), self.added)):
            count_sql = f"sum(IF(place = {index + 1}, occurrences, 0))"
            agg_exprs.append(
                F.expr(
                    f"ln(({count_sql} + {alpha}D) / {total + alpha * self.vocabulary}D) AS weight_{index}"
                )
            )
        indexed_counts = self._counts.withColumn(
            "place", F.array_position(F.lit(self.labels), F.col("label"))
        )
        return indexed_counts.groupBy("feature").agg(*agg_exprs)

    def log_likelihoods(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys`` and ``scores``, the log likelihood of each row's ``features`` per label in ``labels`` order.

        Out-of-vocabulary features are ignored; ``scores`` is null if none remain. Each row is scored
        independently, including duplicate rows and rows with duplicate keys.

        The most frequent features are matched with a broadcast join, up to the broadcast limit. Only
        occurrences of the remaining rare features are shuffled, so the shuffle join has no hot keys.
        """
        if not self.labels:
            return df.selectExpr(*keys, "CAST(NULL AS array<double>) AS scores")
        hashed = df.selectExpr(*keys, "features", "xxhash64(features) AS content")
        features = hashed.selectExpr(
            *keys, "content", "posexplode_outer(features) AS (place, feature)"
        )
        weights = self.weights()
        if self.fits_broadcast:
            joined = features.join(F.broadcast(weights), "feature", "left")
        else:
            # Fewer than _capacity features can exceed this frequency, so they fit in the broadcast.
            is_frequent = f"frequency > {sum(self.totals.values()) // self._capacity}"
            frequent_weights = F.broadcast(weights.filter(is_frequent))
            rare_matches = lookup_join(
                features.join(frequent_weights, "feature", "left_anti"),
                weights.filter(f"NOT {is_frequent}"),
                ["feature"],
                "inner",
            )
            joined = features.join(frequent_weights, "feature", "left").unionByName(
                rare_matches.withColumn("place", F.lit(-1))
            )
        sums_sql = ", ".join(
            f"sum({name})" for name in weights.columns if name.startswith("weight_")
        )
        totals = joined.groupBy(*keys, "content").agg(
            F.expr(f"IF(count(weight_0) = 0, NULL, array({sums_sql})) AS sums"),
            F.expr("int(count_if(coalesce(place, 0) = 0)) AS copies"),
        )
        return totals.selectExpr(
            *keys,
            "explode(array_repeat(transform(sums, sum -> sum / copies), copies)) AS scores",
        )
