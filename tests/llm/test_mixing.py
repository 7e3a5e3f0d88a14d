"""Tests for per-source mixing targets and balanced sampling with the cube method."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from productlake.llm.mixing import (
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.llm.made_up import documents
from tests.support.compare import assert_rows_equal, collect_rows


def test_flight_phase_preserves_totals_and_mean_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(30)
    sizes = rng.choice([0, 5, 5, 5, 80, 3_000], 30)
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng, leave=2) for _ in range(2_000)]
    )
    assert (trials % 1 > 0).sum(axis=1).max() <= 2
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_landing_phase_is_robust_to_size_outlier():
    rng = np.random.default_rng(0)
    probabilities = np.full(50, 0.6)
    sizes = np.append(rng.integers(1, 700, 49), 5_000)
    errors = [
        (
            run_landing_phase(
                run_flight_phase(probabilities, sizes, rng, leave=8), sizes
            )
            - probabilities
        )
        @ sizes
        for _ in range(100)
    ]
    assert np.abs(errors).max() <= 0.01 * probabilities @ sizes


def test_skewed_source_meets_target_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark,
        [
            (n, "w " * rng.randint(1, 200), "hot" if n % 5 else "cool")
            for n in range(1_500)
        ],
    )
    plan_df = plan_mix(
        docs_df, {"hot": 3, "cool": 1}, volume=0.9, max_repeats=2, block_rows=32
    )
    agg_exprs = (
        F.sum(F.expr("size * copies")),
        F.max("target"),
        F.sum("copies"),
        F.sum(F.expr("target / source_size")),
    )
    for _, word_count, target, copies, expected_copies in collect_rows(
        plan_df.groupBy("source").agg(*agg_exprs)
    ):
        assert abs(word_count - target) <= 100 and abs(copies - expected_copies) < 2
    assert_rows_equal(
        plan_mix(docs_df.repartition(3), {"hot": 3, "cool": 1}, 0.9, 2, block_rows=32),
        collect_rows(plan_df),
    )


def test_weights_cycle_in_code_point_order_with_nulls_last_and_excess_is_redistributed(
    spark,
):
    sizes = {"B": 10, "a": 60, "b": 300, "é": 0, None: 130}
    docs_df = documents(
        spark,
        [
            (n, "w\xa0w\t" * size, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    plan_df = plan_mix(docs_df, (5, 2, 1), volume=1.5, max_repeats=2)
    targets = [
        ("B", 10, 20.0),
        ("a", 60, 120.0),
        ("b", 300, 350.0),
        ("é", 0, 0.0),
        (None, 130, 260.0),
    ]
    assert_rows_equal(plan_df.select("source", "source_size", "target"), targets)


def test_handles_nulls_duplicate_rows_and_long_texts(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "a b", None),
        (3, "w " * 200_000, "s"),
        (4, "a", "s"),
        (4, "a", "s"),
    ]
    docs_df = documents(spark, [*rows, (5, "left out", "unlisted")])
    plan_df = plan_mix(docs_df, {None: 1, "s": 1}, volume=9, max_repeats=2)
    expected = [
        (1, 0, 2),
        (2, 0, 2),
        (None, 2, 2),
        (3, 200_000, 2),
        (4, 2, 2),
        (5, 2, 0),
    ]
    assert_rows_equal(plan_df.select("doc_id", "size", "copies"), expected)
    assert_rows_equal(
        apply_mix(docs_df, plan_df), 2 * collect_rows(documents(spark, rows))
    )


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).isEmpty()
