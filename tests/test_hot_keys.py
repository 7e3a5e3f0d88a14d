"""Check the results of the skew-handling operators against naive implementations, and inspect their query plans."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join, with_surrogate_key
from productlake.operators.ordered import (
    OrderedGroups,
    next_row,
    find_nth_smallest,
    previous_row,
    running_max,
    running_min,
    running_sum,
)
from productlake.operators.traversal import find_chain_ends, compute_link_distances
from productlake.plans import all_queries
from productlake.session import TASK_ROWS_SETTING
from tests.support.compare import assert_rows_equal, collect_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def capture_explain_output(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize("task_rows", [40, 100_000])
def test_running_aggregates_match_per_group_reference(spark, task_rows):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 50}"]),
            rng.choice([None, 1, 1, 2, n]),
            n,
            rng.choice([None, n % 17]),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        result = OrderedGroups(df, ["key"], ["time", "id"]).running(
            df,
            before={
                "earlier": running_sum(),
                "high": running_max("value"),
                "previous": previous_row("time", "id"),
            },
            after={
                "later": running_sum("id"),
                "low": running_min("value"),
                "following": next_row("time", "id"),
            },
        )

    def compute_expected_rows(key):
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        for index, row in enumerate(group):
            preceding, following = group[:index], group[index + 1 :]
            preceding_max = max(
                (r[3] for r in preceding if r[3] is not None), default=None
            )
            following_min = min(
                (r[3] for r in following if r[3] is not None), default=None
            )
            yield *row, index, preceding_max, (
                preceding[-1][1:3] if preceding else None
            ), sum(r[2] for r in following), following_min, (
                following[0][1:3] if following else None
            )

    assert_rows_equal(
        result,
        [row for key in {row[0] for row in rows} for row in compute_expected_rows(key)],
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "'hot' AS key", "TIMESTAMP_NTZ '2024-01-01 00:00:00.000123' AS time", "id"
    )
    with settings(
        spark,
        {
            TASK_ROWS_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        ranked_df = OrderedGroups(df, ["key"], ["time", "id"]).running(
            df, before={"earlier": running_sum()}
        )
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.expr("every(earlier = id)"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 16_000
    assert all(is_correct for *_, is_correct in partition_stats)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, how):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 64,
    }
    skewed_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(2500).groupBy(F.expr("id AS key")).count()
    with settings(spark, NO_BROADCAST | skew_conf):
        totals_df = (
            lookup_join(skewed_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.expr("sum(hash(*))"), F.count("*"))
        )
        actual = totals_df.collect()
        assert "skew=true" in capture_explain_output(totals_df)
    assert_rows_equal(
        skewed_df.join(lookup_df, "key", how)
        .groupBy("key")
        .agg(F.expr("sum(hash(*))"), F.count("*")),
        actual,
    )


@pytest.mark.parametrize("rank", [1, 2, 150, 301, 302, 999])
def test_find_nth_smallest_is_exact_over_full_int64_range(spark, rank):
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(100),
            *(random.Random(n).getrandbits(64) - 2**63 for n in range(200)),
        }
    )
    df = spark.range(1).select(F.explode(F.lit(ids)).alias("id"))
    assert find_nth_smallest(df, "id", rank, ids[0], ids[-1]) == ids[:rank][-1]
    assert find_nth_smallest(df, "id", rank, 100, 200) is None


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    key_mappings = [
        dict(
            collect_rows(
                with_surrogate_key(
                    spark.range(0, 60_000, numPartitions=n),
                    "serial",
                    ["id"],
                    F.lit(500),
                )
            )
        )
        for n in (1, 7)
    ]
    assert key_mappings[0] == key_mappings[1]
    assert len(set(key_mappings[0].values())) == 60_000
    assert min(key_mappings[0].values()) > 500


@pytest.mark.parametrize("task_rows", [50, 100_000])
def test_traversal_handles_long_chains_and_cycles(spark, task_rows):
    """Run 1 is a chain of 300 pages that cycles back to page 200; run 2 is a single page that links to itself."""
    links = [(1, f"p{n}", f"p{n + 1 if n < 299 else 200}") for n in range(300)] + [
        (2, "p0", "p0")
    ]
    pages = spark.createDataFrame(links, "run_id bigint, url string, next_url string")
    seeds = spark.createDataFrame(
        [(1, "p0"), (1, "p250"), (1, "absent"), (2, "p0"), (3, "p0")],
        "run_id bigint, seed string",
    )
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        distances = compute_link_distances(pages, seeds)
        chain_ends = find_chain_ends(pages)
    cycle_distances = [(1, "p250", f"p{n}", (n - 250) % 100) for n in range(200, 300)]
    assert_rows_equal(
        distances,
        [(1, "p0", f"p{n}", n) for n in range(300)]
        + cycle_distances
        + [(2, "p0", "p0", 0)],
    )
    cycle_ends = [(1, f"p{n}", 100, f"p{n - 1}", "loop") for n in range(201, 300)]
    assert_rows_equal(
        chain_ends,
        [(1, f"p{n}", 300 - n, "p299", "loop") for n in range(201)]
        + cycle_ends
        + [(2, "p0", 1, "p0", "loop")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "extract_products",
        "extract_prices",
        "extract_reviews",
        "crawl_run_report",
        "walk_review_pages",
    ],
)
def test_pages_are_parsed_once_without_shuffle_when_scan_has_enough_partitions(
    spark, sample_shop, name
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1024}):
        plan = capture_explain_output(all_queries()[name](spark, sample_shop))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in re.search("ArrowEvalPython.*?FileScan", plan, re.DOTALL)[0]


def test_newest_products_applies_window_group_limit_before_shuffle(spark, sample_shop):
    plan = capture_explain_output(
        all_queries()["newest_products_per_category"](spark, sample_shop)
    )
    assert re.search(
        r"Exchange hashpartitioning\(category_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "pending_reviews",
        "price_at_review_time",
        "verify_discounts",
        "category_overlap",
        "approx_hot_products",
    ],
)
def test_plans_do_not_require_broadcast_or_cross_join(spark, sample_shop, name):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "Broadcast|CartesianProduct",
            capture_explain_output(all_queries()[name](spark, sample_shop)),
        )
