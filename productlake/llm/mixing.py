"""Mix sources to target weights using balanced sampling.

A source with a sampling rate of 1.3 contributes every document once, plus a second copy with probability 0.3.
Sampling independently would miss the target due to variance. The cube method (Deville and Tillé,
"Efficient balanced sampling", 2004) instead rounds the inclusion probabilities with a random walk that preserves
each source's expected token count and expected document count.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.workspace import Workspace
from productlake.operators.keyed import lookup_join, union_all
from productlake.operators.ordered import OrderedGroups, running_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_BALANCE_CONSTRAINTS = 2
MAX_LANDING_DOCUMENTS = 8
DOCUMENT_COUNT_PENALTY = 0.01
PROBABILITY_TOLERANCE = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
    block_rows: int = 1_024,
) -> DataFrame:
    """Compute how many copies of each document to sample: ``doc_id, source, size, source_size, target, copies``.

    A budget of ``volume`` times the total document size is allocated to the sources by weight. Each target is capped
    at ``max_repeats`` times its source's size, and the excess is redistributed to the other sources by weight.
    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is cycled over the
    sources in code point order, nulls last. ``size`` defaults to the word count of ``text``. Each task balances about
    ``block_rows`` documents at a time, regardless of source size.

    The sample depends on the ids and the seed, not on partitioning, and ties are broken by a hash of the id. Null is
    a valid source and id, and a null size counts as 0. Rows that share an id and source are treated as one document,
    with their sizes summed. A source of size 0 contributes nothing, and empty input returns no rows. Texts are never
    truncated, and other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume, max_repeats) < 0
        or block_rows < 2 * MAX_LANDING_DOCUMENTS
    ):
        raise ValueError(
            f"Give weights, no negative number, and blocks of {2 * MAX_LANDING_DOCUMENTS} rows or more."
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    with Workspace(docs.sparkSession) as workspace:
        # Wrap the source in a struct for a null-safe join key: null struct fields compare equal.
        doc_sizes = docs.select(
            "doc_id", F.struct("source").alias("origin"), size.alias("size")
        )
        doc_sizes = workspace.hold(
            doc_sizes.groupBy("doc_id", "origin").agg(F.sum("size").alias("size"))
        )
        sources = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("undecided")
        )
        targets = workspace.hold(
            _add_target_sizes(
                workspace.hold(_add_source_weights(workspace.hold(sources), weights)),
                volume,
                max_repeats,
            )
        )
        sampling_rate = F.least(
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
            F.lit(float(max_repeats)),
        )
        pending, decided_dfs = (
            lookup_join(doc_sizes, targets, ["origin"]).withColumn(
                "copies", sampling_rate
            ),
            [],
        )
        max_undecided = targets.agg(F.max("undecided")).first()[0] or 0
        while True:
            doc_hash = F.xxhash64("doc_id", F.lit(f"{seed}/{len(decided_dfs)}"))
            balanced = workspace.hold(_balance_blocks(pending, block_rows, doc_hash))
            decided_dfs.append(balanced.filter("copies = floor(copies)"))
            if max_undecided <= block_rows:
                break
            pending = balanced.filter("copies <> floor(copies)")
            max_undecided = NUM_BALANCE_CONSTRAINTS * ceil(max_undecided / block_rows)
        columns = (
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "CAST(copies AS int) AS copies",
        )
        return Workspace(docs.sparkSession).hold(
            union_all(decided_dfs).selectExpr(*columns)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the number of ``copies`` that ``plan_mix`` assigned to its document."""
    join_key = F.struct("doc_id", "source").alias("key")
    sampled = docs.select(join_key, F.struct("*").alias("row")).join(
        plan.filter("copies > 0").select(join_key, "copies"), "key"
    )
    return sampled.select(F.inline(F.array_repeat("row", "copies")))


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_index = F.array_position(
            F.array(*(F.array(F.lit(name).cast("string")) for name in weights)),
            F.array(source),
        )
        return sources.withColumn(
            "weight",
            F.lit([0.0, *map(float, weights.values())])[weight_index.cast("int")],
        )
    with_sort_keys = sources.select(
        "*", F.lit(0).alias("corpus"), source.isNull().alias("unnamed"), source
    )
    ranked = OrderedGroups(with_sort_keys, ["corpus"], ["unnamed", "source"]).running(
        with_sort_keys, before={"rank": running_sum()}
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, F.lit([*map(float, weights)])[weight_index].alias("weight")
    )


def _add_target_sizes(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until no further source reaches its cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight > cap
        remaining_budget, uncapped_weight, num_capped = sources.agg(
            F.sum(size * float(volume) - F.when(is_capped, cap).otherwise(0.0)),
            # Decimal sums are order-independent, so reruns produce bit-identical results.
            F.sum(F.when(~is_capped, weight).cast("decimal(38,18)")),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, cap)
            ).drop("weight")
        size_per_weight = max(
            size_per_weight, remaining_budget / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _balance_blocks(docs: DataFrame, block_rows: int, doc_hash: Column) -> DataFrame:
    """Round ``copies`` per block. Each block leaves up to two documents undecided, unless it is its source's only block."""
    docs = docs.withColumn(
        "blocks", F.ceil(F.col("undecided") / block_rows)
    ).withColumn("ticket", doc_hash)
    docs = docs.withColumn("block", F.pmod("ticket", "blocks"))
    balanced = docs.groupBy("origin", "block").applyInArrow(_balance_block, docs.schema)
    return balanced.withColumn(
        "undecided", NUM_BALANCE_CONSTRAINTS * F.col("blocks")
    ).drop("blocks", "block", "ticket")


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("ticket")
    probs, base_copies = np.modf(block["copies"].to_numpy())
    sizes = block["size"].to_numpy()
    is_final_round = block["blocks"][0].as_py() == 1
    rng = np.random.default_rng(block["ticket"][0].as_py() % 2**64)
    probs = run_flight_phase(
        probs,
        sizes,
        rng,
        MAX_LANDING_DOCUMENTS if is_final_round else NUM_BALANCE_CONSTRAINTS,
    )
    copies = base_copies + (
        run_landing_phase(probs, sizes) if is_final_round else probs
    )
    return block.set_column(
        block.column_names.index("copies"), block.field("copies"), pa.array(copies)
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1 until at most ``leave`` remain fractional, preserving both totals.

    Each step moves the probability of the largest undecided document against all the others, in a direction that
    preserves the expected count and the expected size, until some probability reaches 0 or 1. The step is taken
    forwards or backwards at random, weighted so that every probability is unchanged in expectation. Processing the
    largest documents first keeps the rounding error of the landing phase small.
    """
    probs = probs.copy()
    undecided = np.argsort(-sizes, kind="stable")
    undecided = undecided[probs[undecided] % 1 > 0]
    while len(undecided) > leave:
        current = probs[undecided]
        direction = _find_null_space_direction(
            current * (1 - current), sizes[undecided]
        )
        rate_to_one = direction / (1 - current)
        rate_to_zero = -direction / current
        forward_step = 1 / max(rate_to_one.max(), rate_to_zero.max())
        backward_step = 1 / min(rate_to_one.min(), rate_to_zero.min())
        current += direction * (
            backward_step
            if rng.random() * (forward_step - backward_step) < forward_step
            else forward_step
        )
        is_fractional = np.abs(current - 0.5) < 0.5 - PROBABILITY_TOLERANCE
        probs[undecided] = np.where(is_fractional, current, current > 0.5)
        undecided = undecided[is_fractional]
    return probs


def _find_null_space_direction(variances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that preserves both totals: the first probability rises and the rest offset it, weighted by variance."""
    if sizes[1] == sizes[-1]:
        # Equal-sized documents cannot offset a larger one, only each other.
        return np.concatenate([[0.0, 1.0], -variances[2:] / variances[2:].sum()])
    weights = variances[1:] / variances[1:].sum()
    deviations = sizes - (weights * sizes[1:]).sum()
    return np.concatenate(
        [
            [1.0],
            -weights
            * (
                1
                + deviations[0] * deviations[1:] / (weights * deviations[1:] ** 2).sum()
            ),
        ]
    )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Try every rounding of the few remaining fractional probabilities and return the one closest to the totals."""
    undecided = np.flatnonzero(probs % 1)
    rounded = probs.copy()
    if len(undecided):
        roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
        deltas = roundings - probs[undecided]
        scale = max(sizes[undecided].mean(), 1)
        costs = (
            deltas @ sizes[undecided] / scale
        ) ** 2 + DOCUMENT_COUNT_PENALTY * deltas.sum(axis=1) ** 2
        rounded[undecided] = roundings[costs.argmin()]
    return rounded
