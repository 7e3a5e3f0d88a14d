"""Compare weighted MinHash duplicate classes with an all-pairs reference implementation in plain Python."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from productlake.llm import buckets, near_duplicates, weighted_sketches
from productlake.llm.components import connected_components
from productlake.llm.near_duplicates import (
    drop_near_duplicates,
    assign_duplicate_classes,
    find_duplicate_links,
)
from productlake.llm.weighted_sketches import weighted_minhash
from productlake.llm.words import TokenizedTexts
from productlake.llm.workspace import Workspace
from productlake.session import TASK_ROWS_SETTING
from productlake.sources.files import materialize
from tests.llm.made_up import documents, generate_words
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_similar_pairs(texts):
    words_by_text = {text: re.findall(r"[^\W_]+", text.lower()) for text in texts}
    shingle_counts = {
        text: Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
        for text, words in words_by_text.items()
    }
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    weights = {
        text: Counter(
            {
                s: n
                * math.sqrt(1 + math.log((1 + len(shingle_counts)) / (1 + doc_freq[s])))
                for s, n in counts.items()
            }
        )
        for text, counts in shingle_counts.items()
    }
    pairs = combinations(enumerate(map(weights.get, texts)), 2)
    similarities = {
        (n, m): (a & b).total() / (a | b).total() for (m, a), (n, b) in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def compute_duplicate_classes(spark, rows):
    return assign_duplicate_classes(documents(spark, rows)).select("doc_id", "class_id")


def fill_template(values):
    """Return a page of 150 fixed words, inserting one value after every 25 words until the values run out."""
    template = generate_words(0, 150)
    return " ".join(
        word
        for n in range(6)
        for word in [*template[25 * n : 25 * n + 25], *values[n : n + 1]]
    )


def test_word_hashes_are_position_independent():
    words = TokenizedTexts(["Été, x² «ÉTÉ»", "", "...", "étés été"])
    assert words.rows.tolist() == [0, 0, 0, 3, 3] and words.lengths.tolist() == [
        3,
        2,
        3,
        4,
        3,
    ]
    assert len(set(words.hashes[[0, 2, 4]])) == 1 and len(set(words.hashes)) == 3
    assert len(set(words.stems(3)[1])) == 1
    assert words.shingles(2)[0].tolist() == [0, 0, 3] and words.shingles(5)[
        0
    ].tolist() == [0, 3]


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(-(2**63), 2**63, 300)
    weights_a = rng.uniform(0.1, 9, 300).astype(np.float32)
    for weights_b in (
        weights_a,
        2 * weights_a,
        weights_a[:100],
        rng.permutation(weights_a),
    ):
        overlap = np.minimum(weights_a[: len(weights_b)], weights_b).sum()
        signatures = [
            weighted_minhash(shingles[: len(weights)], weights, 4_000)
            for weights in (weights_a, weights_b)
        ]
        assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
            overlap / (weights_a.sum() + weights_b.sum() - overlap), abs=0.025
        )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 200)),
        *(rng.sample(range(200, 300), 2) for _ in range(60)),
    ]
    with settings(spark, {TASK_ROWS_SETTING: 60}), Workspace(spark) as workspace:
        result_df = connected_components(
            workspace.hold(spark.createDataFrame(edges, "node long, root long")),
            workspace,
        )
        assert_rows_equal(
            result_df,
            [
                pair
                for pair in reference_connected_components(range(300), edges).items()
                if pair[0] != pair[1]
            ],
        )


def test_classes_and_partners_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_SIDE", 16)
    monkeypatch.setattr("productlake.llm.weighted_sketches.BLOCK_BYTES", 40_000)
    rng = random.Random(0)
    original = generate_words(0, 120)
    boilerplate = generate_words(1, 60)
    chain_words = generate_words(2, 400)
    variants = [
        [
            rng.choice(["the", "of"]) if rng.random() < n / 3_000 else word
            for word in original[: rng.choice([120, 120, 95])]
        ]
        for n in range(150)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    non_duplicates = [boilerplate + generate_words(seed, 40) for seed in range(10, 40)]
    texts = [
        " ".join(words)
        for words in (
            *variants,
            *chain,
            *non_duplicates,
            ["la"] * 50,
            ["la"] * 55,
            ["la"] * 200,
        )
    ]
    rng.shuffle(texts)
    similar_pairs = reference_similar_pairs(texts)
    expected = reference_connected_components(range(len(texts)), similar_pairs)
    assert 60 < len(set(expected.values())) < 150
    actual = collect_rows(assign_duplicate_classes(documents(spark, enumerate(texts))))
    assert sorted(row[:2] for row in actual) == sorted(expected.items())
    assert {doc_id for doc_id, _, partner, _ in actual if partner is not None} == {
        n for pair in similar_pairs for n in pair
    }
    for doc_id, _, partner, similarity in actual:
        assert partner is None or similarity == pytest.approx(
            similar_pairs[max(doc_id, partner), min(doc_id, partner)]
        )


def test_links_exact_duplicates_to_first_occurrence_and_near_duplicates_to_each_other(
    spark,
):
    text = " ".join(generate_words(0, 100))
    texts = [text, f"{text} and more", text, "something else", text]
    links_df = find_duplicate_links(documents(spark, enumerate(texts)))
    assert_rows_equal(
        links_df,
        [(1, 0, reference_similar_pairs(texts)[1, 0]), (2, 0, 1.0), (4, 0, 1.0)],
    )


def test_bucket_splitting_reduces_near_threshold_candidates_without_losing_links(
    spark, monkeypatch
):
    original_split_crowded = buckets.split_crowded
    candidate_counts = []

    def split_crowded_spy(members_df, *args):
        split_df = original_split_crowded(members_df, *args)
        candidate_counts.extend(
            df.filter("node <> pivot.node").groupBy().sum("size").first()[0]
            for df in (members_df, split_df)
        )
        return split_df

    monkeypatch.setattr(buckets, "split_crowded", split_crowded_spy)
    # Any two pages share at most one field value, but each value appears on dozens of pages.
    fields = [
        [f"f{n}v{(page % 59 + n * (page // 59)) % 59}" for n in range(3)]
        for page in range(3_000)
    ]
    texts = [fill_template(values) for values in fields]
    texts += [f"{texts[page]} again" for page in range(0, 3_000, 100)]
    assert len(reference_similar_pairs([*texts[:150], texts[3_000]])) == 1
    expected = [(n, n if n < 3_000 else 100 * (n - 3_000)) for n in range(len(texts))]
    assert_rows_equal(compute_duplicate_classes(spark, enumerate(texts)), expected)
    before, after = candidate_counts
    # Each page has 15 shingles that contain a field value, and each of those appears on about 51 pages.
    assert after < 15 * 51 * len(texts) < before / 10


def test_texts_are_shuffled_once(spark, monkeypatch):
    original_hold, plans = Workspace.hold, []

    def hold_spy(workspace, df):
        if "rarest" in df.columns:
            df.collect()
            plans.append(get_physical_plan(df).partition("== Initial Plan ==")[0])
        return original_hold(workspace, df)

    monkeypatch.setattr(Workspace, "hold", hold_spy)
    find_duplicate_links(
        materialize(documents(spark, [(1, "a b c d e f"), (2, "a b c d e f g")]))
    )
    (plan,) = plans
    assert "ReusedExchange" in plan and plan.count("Scan parquet") == 3


def test_large_cluster_avoids_all_pairs_comparison_when_other_texts_are_more_central(
    spark, monkeypatch
):
    original_verified = near_duplicates._verified
    pair_counts = []

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    base_words = generate_words(0, 100)
    cluster = [[*base_words, f"w{n}"] for n in range(600)]
    extended = [
        [*base_words, *generate_words(1 + n % 3, 25), f"w{n}"] for n in range(60)
    ]
    result_df = compute_duplicate_classes(
        spark, enumerate(map(" ".join, cluster + extended))
    )
    assert_rows_equal(
        result_df, [(n, 0 if n < 600 else 600 + n % 3) for n in range(660)]
    )
    assert sum(pair_counts) < 50 * 660


def test_keeps_one_row_per_class_for_edge_case_rows(spark):
    long_doc_words = generate_words(0, 60_000)
    retained_rows = [
        (1, None),
        (3, "!!"),
        (4, "??"),
        (5, "Two words"),
        (7, " ".join(long_doc_words)),
        (9, " ".join(long_doc_words[:30_000])),
        (None, "!!"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "Two words"),
        (6, "two, WORDS."),
        (8, " ".join(long_doc_words[500:])),
        (10, "!!"),
        (10, "other text"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, retained_rows + duplicate_rows)),
        collect_rows(documents(spark, retained_rows)),
    )


def test_skewed_id_is_spread_across_tasks(spark, monkeypatch):
    original_sketch_texts = near_duplicates.sketch_texts
    max_rows_per_hash = []

    def sketch_texts_spy(texts_df, *args):
        hash_counts_df = (
            texts_df.selectExpr(weighted_sketches.ROW_HASH_EXPR)
            .groupBy("ticket")
            .count()
        )
        max_rows_per_hash.append(hash_counts_df.selectExpr("max(count)").first())
        return original_sketch_texts(texts_df, *args)

    monkeypatch.setattr(near_duplicates, "sketch_texts", sketch_texts_spy)
    monkeypatch.setattr(weighted_sketches, "BLOCK_BYTES", 20_000)
    texts = [" ".join(generate_words(seed, 80)) for seed in range(202)]
    rows = [
        *((7, text) for text in texts[:200]),
        *[(8, texts[200])] * 200,
        (1, texts[201]),
    ]
    rows += [
        (3, f"{texts[0]} more"),
        (9, f"{texts[199]} more"),
        (10, f"{texts[200]} more"),
    ]
    assert_rows_equal(
        compute_duplicate_classes(spark, rows),
        [(1, 1), (3, 3), (7, 3), (9, 3), (8, 8), (10, 8)],
    )
    assert max_rows_per_hash == [(1,)]


def test_empty_input(spark):
    assert assign_duplicate_classes(documents(spark, [])).isEmpty()
