"""Tests for unsupervised language discovery, evaluated against ground-truth tags that are hidden from the job."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from productlake.cli import main
from productlake.functions.trigrams import count_trigrams_per_partition
from productlake.jobs import discovery, enrich
from productlake.operators.bayes import BROADCAST_BYTES
from productlake.operators.discovery import (
    UNNAMED_LABEL_PREFIX,
    GroupDetector,
    compute_label_similarity,
)
from productlake.operators.languages import TrigramModel
from productlake.plans.languages import discover_review_languages
from productlake.sources.files import materialize
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS
from tests.support.compare import assert_rows_equal, contents, collect_rows, settings

CORPUS_LANGUAGE_CODES = {
    "English": "en",
    "Spanish": "es",
    "French": "fr",
    "German": "de",
}
RELATED_LANGUAGES = ("Italian", "Polish", "Portuguese")


def make_group_detector(spark, *groups):
    return GroupDetector(
        make_trigram_counts(
            spark,
            **{
                f"{UNNAMED_LABEL_PREFIX}{n}": counts
                for n, counts in enumerate(groups, 1)
            },
        )
    )


def make_trigram_counts(spark, **profiles):
    rows = [
        (name, trigram, count)
        for name, counts in profiles.items()
        for trigram, count in counts.items()
    ]
    return materialize(
        spark.createDataFrame(
            rows, "language_name string, trigram string, occurrences long"
        )
    )


@pytest.fixture(scope="module")
def labels(sample_shop):
    tags = pq.read_table(f"{sample_shop}/review_languages.parquet").sort_by(
        [("tag_id", "descending")]
    )
    return {tag["review_id"]: tag["detected_language"] for tag in tags.to_pylist()}


@pytest.fixture(scope="module")
def discovered(spark, sample_shop, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("discovered")
    return store_dir, collect_rows(
        discover_review_languages(spark, sample_shop, str(store_dir))
    )


def test_finds_one_group_per_language_and_tags_only_corpus_languages(
    spark, sample_shop, labels, discovered
):
    store_dir, rows = discovered
    assert (
        len({row[0] for row in rows})
        == len(rows)
        == pq.read_metadata(f"{sample_shop}/reviews.parquet").num_rows
    )
    labeled_rows = [
        (labels[review_id], *rest)
        for review_id, *rest in rows
        if labels.get(review_id) and rest[0]
    ]
    assert (
        np.mean(
            [
                predicted == CORPUS_LANGUAGE_CODES[label]
                for label, _, _, predicted in labeled_rows
                if label in CORPUS_LANGUAGE_CODES
            ]
        )
        > 0.93
    )
    for related_language in RELATED_LANGUAGES:
        assert (
            np.mean(
                [
                    status == "unknown"
                    for label, _, status, _ in labeled_rows
                    if label == related_language
                ]
            )
            > 0.85
        )
    largest_groups = Counter(group for _, group, _, _ in labeled_rows).most_common(9)
    top_labels = [
        Counter(row[0] for row in labeled_rows if row[1] == group).most_common(1)[0]
        for group, _ in largest_groups
    ]
    assert len({label for label, _ in top_labels}) == 9 and sum(
        count for _, count in top_labels
    ) > 0.93 * len(labeled_rows)

    snapshot = contents(store_dir)
    assert_rows_equal(
        discover_review_languages(spark, sample_shop, str(store_dir)), rows
    )
    assert contents(store_dir) == snapshot


def test_small_externally_labeled_sample_labels_remaining_groups(
    spark, labels, discovered, tmp_path
):
    store_dir, rows = discovered
    store = Store(spark, store_dir)
    deferred_ids = {
        review_id for review_id, _, status, _ in rows if status == "unknown"
    }
    samples = collect_rows(
        discovery.sample_reviews_for_labeling(
            store, discovery.get_or_create_group_detector(store, "groups"), per_group=12
        )
    )
    assert {review_id for _, review_id, _ in samples} <= deferred_ids and len(
        samples
    ) < len(deferred_ids) / 10
    service_labels = [
        (review_id, labels[review_id])
        for _, review_id, _ in samples
        if labels.get(review_id)
    ]
    enrich.add_tags(
        store,
        spark.createDataFrame(
            service_labels, "review_id long, detected_language string"
        ),
        "service",
    )

    options = f"--store {store_dir} --load-id rest --detector named --groups-from groups --output {tmp_path}/left"
    main(["discover-languages", *options.split()])
    tags = dict(
        collect_rows(
            store.added_by(REVIEW_LANGUAGES, "rest").select(
                "review_id", "detected_language"
            )
        )
    )
    assert tags.keys() <= deferred_ids and len(tags) > 0.9 * len(deferred_ids)
    assert (
        np.mean(
            [
                language == labels[review_id]
                for review_id, language in tags.items()
                if labels.get(review_id)
            ]
        )
        > 0.93
    )
    assert enrich.get_deferred_reviews(store).count() == len(deferred_ids) - len(
        service_labels
    ) - len(tags)


def test_label_similarity_equals_bhattacharyya_coefficient(spark):
    profiles = dict(a={"abc": 1, "bcd": 3}, b={"abc": 8, "xyz": 2}, c={"bcd": 5})
    distributions = [
        {trigram: count / sum(counts.values()) for trigram, count in counts.items()}
        for counts in profiles.values()
    ]
    expected = [
        [sum(math.sqrt(p[key] * q.get(key, 0)) for key in p) for q in distributions]
        for p in distributions
    ]
    count_dfs = make_trigram_counts(
        spark, a=profiles["a"], b=profiles["b"]
    ), make_trigram_counts(spark, a=profiles["c"])
    assert compute_label_similarity(*map(TrigramModel, count_dfs)) == pytest.approx(
        np.array(expected)
    )


def test_corpus_language_missing_from_store_does_not_label_related_group(spark):
    corpus = make_trigram_counts(
        spark,
        one={"aaa": 9, "aab": 1},
        two={"bbb": 9, "bba": 1},
        three={"ccc": 5, "ccd": 5},
    )
    groups = [
        {"aaa": 9, "aac": 1},
        {"bbb": 9, "bbc": 1},
        {"ccc": 5, "cce": 5},
        {"aaa": 7, "aad": 3},
    ]
    labeled_detector = make_group_detector(spark, *groups).named_like(
        TrigramModel(corpus)
    )
    assert labeled_detector.model.labels == [
        "one",
        "two",
        f"{UNNAMED_LABEL_PREFIX}3",
        f"{UNNAMED_LABEL_PREFIX}4",
    ]


def test_group_label_requires_majority_and_minimum_votes(spark):
    detector = make_group_detector(spark, *({letter * 3: 9} for letter in "abcd"))
    votes = dict(aaa="XXXY", bbb="XXXYYY", ccc="ZZ", ddd="XXX")
    examples = [
        (0, text, language)
        for text, languages in votes.items()
        for language in languages
    ]
    labeled_detector = detector.named_by(
        spark.createDataFrame(examples, ["review_id", "review_text", "language_name"])
    )
    assert labeled_detector.model.totals == {
        "X": 18,
        f"{UNNAMED_LABEL_PREFIX}2": 9,
        f"{UNNAMED_LABEL_PREFIX}3": 9,
    }
    reviews = spark.createDataFrame(
        enumerate(["ddd", "bbb", "zzz", "12", None]),
        "review_id long, review_text string",
    )
    assert_rows_equal(
        labeled_detector.detect(reviews).drop("certainty_percentage"),
        enumerate(["X", None, None, None, None]),
    )


def test_single_text_forms_no_group_and_stays_pending(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.insert(
        REVIEWS,
        spark.createDataFrame(
            [(1, "good"), (2, "5!"), (3, None)], ["review_id", "review_text"]
        ),
        "a",
    )
    enrich.enrich(
        store,
        "a",
        detector=discovery.get_or_create_group_detector(store, "groups"),
        allow_untrained=True,
    )
    statuses = enrich.get_enrichment_outcomes(store, "a").select("review_id", "status")
    assert_rows_equal(statuses, [(1, "unknown"), (2, "no_result"), (3, "no_result")])
    with pytest.raises(ValueError, match="no detector of groups"):
        discovery.get_or_create_group_detector(store, "other", groups_from="groups")


def test_discovery_reads_each_review_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def generate_text(number):
        read_count.add(1)
        return f"{'very good lamp' if number % 2 else 'sehr schöne Leuchte'} {number}"

    reviews = spark.range(40).select(F.col("id").alias("review_id"))
    detector = GroupDetector.discover(
        reviews.withColumn(
            "review_text", generate_text.asNondeterministic()("review_id")
        )
    )
    assert len(detector.model.labels) == 2 and read_count.value == 40


def test_trigram_counts_are_aggregated_across_batches_up_to_buffer_limit(
    spark, monkeypatch
):
    df = spark.range(90, numPartitions=1).selectExpr(
        "get(array('a', 'b'), int(id % 3)) AS label", "'xxxxy' AS text"
    )
    expected = [
        (label, trigram, count)
        for label in "ab"
        for trigram, count in (("xxx", 60), ("xxy", 30))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        assert_rows_equal(
            count_trigrams_per_partition(df, "label", F.col("text")), expected
        )
        monkeypatch.setattr("productlake.functions.trigrams.MAX_HELD_COUNTS", 8)
        assert_rows_equal(
            count_trigrams_per_partition(df, "label", F.col("text")), expected
        )
        monkeypatch.setattr("productlake.functions.trigrams.MAX_HELD_COUNTS", 5)
        monkeypatch.setattr("productlake.functions.trigrams.MAX_DENSE_CELLS", 0)
        partial_counts = count_trigrams_per_partition(df, "label", F.col("text"))
        assert partial_counts.count() == 5 * len(expected)
        assert_rows_equal(partial_counts.groupBy("label", "trigram").sum(), expected)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 1])
def test_recount_assigns_trigrams_to_most_likely_group(spark, broadcast_bytes):
    model = TrigramModel(
        make_trigram_counts(spark, a={"aaa": 9}, b={"bbb": 9}, c={"ccc": 9}),
        broadcast_bytes,
    )
    texts = ["zzz", "aaaa", None, "bbbaaa", "bbbx", "", "ccc", "zzz"]
    reviews = spark.createDataFrame(
        enumerate(texts), "review_id long, review_text string"
    ).coalesce(1)
    expected = dict(
        a={"aaa": 2, "bbb": 1, "bba": 1, "baa": 1}, b={"bbb": 1, "bbx": 1, "ccc": 1}
    )
    assert_rows_equal(
        model.recounted(reviews, F.col("review_text"), {"c": "b"}),
        [
            (name, trigram, count)
            for name, counts in expected.items()
            for trigram, count in counts.items()
        ],
    )
    assert_rows_equal(
        model.recounted(
            reviews.filter("review_text = 'zzz'"), F.col("review_text"), {}
        ),
        [],
    )
