"""Near-duplicate detection using weighted MinHash with LSH banding, verified by weighted Jaccard similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.llm import buckets
from productlake.llm.components import connected_components
from productlake.llm.expressions import text_or_empty
from productlake.llm.weighted_sketches import (
    ROW_HASH_EXPR,
    SimilarityConfig,
    sketch_texts,
)
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import (
    lookup_join,
    split_by_bloom_filter,
    union_all,
    with_surrogate_key,
)


def find_duplicate_links(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return verified ``doc_id, partner_id, similarity`` links that connect all duplicate ``(doc_id, text)`` rows.

    Exact duplicates are linked to the lowest id with the same text. Distinct texts are linked if the similarity of
    their TF-IDF weighted shingles reaches the threshold, unless other links already connect them, so a group has about
    as many links as members. Shingles ignore case and punctuation. Document frequencies are computed over all
    documents, counting identical texts once.

    Null text is treated as empty. A text without words is linked only to identical texts, and a text shorter than a
    shingle forms a single shingle. Duplicate rows count once, and an id with several texts gets the links of all of
    them. Rows with a null id are skipped. Texts are never truncated, the threshold is inclusive, other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    ).filter("doc_id IS NOT NULL")
    digests = texts.selectExpr(
        "doc_id",
        ROW_HASH_EXPR,
        "unhex(sha(text)) AS digest",
        "octet_length(text) AS bytes",
    )
    with Workspace(spark) as workspace:
        doc_digests = workspace.hold(digests)
        canonical = doc_digests.groupBy("digest").agg(
            F.expr("min(struct(doc_id, ticket, bytes)) AS first")
        )
        canonical = workspace.hold(
            with_surrogate_key(
                canonical.select("digest", "first.*"), "text_id", ["digest"], F.lit(0)
            )
        )
        sketches = sketch_texts(
            _deduplicate_texts(texts, _find_duplicate_ids(doc_digests), workspace),
            canonical,
            likeness,
            workspace,
        )
        near_links = _link_similar_texts(sketches, likeness, workspace)
        for side, id_col in (("one", "doc_id"), ("other", "partner_id")):
            near_links = lookup_join(
                near_links,
                canonical.selectExpr(f"text_id AS {side}", f"doc_id AS {id_col}"),
                [side],
                "inner",
            )
        exact_links = lookup_join(
            doc_digests,
            canonical.selectExpr("digest", "doc_id AS partner_id", "1D AS similarity"),
            ["digest"],
        )
        links = union_all([exact_links, near_links]).filter("doc_id <> partner_id")
        by_pair = links.groupBy(
            F.greatest("doc_id", "partner_id").alias("doc_id"),
            F.least("doc_id", "partner_id").alias("partner_id"),
        )
        return Workspace(spark).hold(
            by_pair.agg(F.max("similarity").alias("similarity"))
        )


def assign_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, partner_id, similarity`` for each id; see ``find_duplicate_links`` for edge cases.

    ``class_id`` is the lowest id in the document's connected component. ``partner_id`` is the most similar directly
    linked document, with ties broken by the lowest id, or null if the document has no duplicates.
    """
    links = find_duplicate_links(docs, likeness)
    symmetric_links = links.union(links.select("partner_id", "doc_id", "similarity"))
    best_links = symmetric_links.groupBy("doc_id").agg(
        F.expr("min_by(partner_id, struct(-similarity, partner_id)) AS partner_id"),
        F.expr("max(similarity) AS similarity"),
    )
    ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return (
        ids.join(_get_non_canonical_docs(links), "doc_id", "left")
        .join(best_links, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "partner_id",
            "similarity",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each class of ``assign_duplicate_classes``, plus all rows with a null id.

    If several rows share that id, one with the lowest text hash is kept. Rows that a Bloom filter rules out as
    duplicates are not shuffled.
    """
    ids_to_drop = _get_non_canonical_docs(find_duplicate_links(docs, likeness)).select(
        "doc_id"
    )
    candidate_ids = Workspace(docs.sparkSession).hold(
        ids_to_drop.union(_find_duplicate_ids(docs))
    )
    candidates, passthrough = split_by_bloom_filter(
        docs.filter("doc_id IS NOT NULL"), candidate_ids
    )
    one_per_id = candidates.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    )
    deduplicated = one_per_id.join(ids_to_drop, "doc_id", "left_anti").select("row.*")
    return passthrough.union(deduplicated).union(docs.filter("doc_id IS NULL"))


def _get_non_canonical_docs(links: DataFrame) -> DataFrame:
    """Return ``doc_id, class_id`` for all linked documents except the one with the lowest id in each class."""
    with Workspace(links.sparkSession) as workspace:
        components = connected_components(
            links.selectExpr("doc_id AS node", "partner_id AS root"), workspace
        )
        return Workspace(links.sparkSession).hold(components.toDF("doc_id", "class_id"))


def _find_duplicate_ids(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .count()
        .filter("count > 1")
        .select("doc_id")
    )


def _deduplicate_texts(
    texts: DataFrame, duplicate_ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Drop duplicate rows, which would skew any hash partitioning. Only rows with duplicate ids are shuffled."""
    if duplicate_ids.isEmpty():
        return texts
    candidates, passthrough = split_by_bloom_filter(
        texts, workspace.hold(duplicate_ids)
    )
    return passthrough.unionByName(workspace.hold(candidates.distinct()))


def _link_similar_texts(
    sketches: DataFrame, likeness: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return ``(one, other, similarity)`` links that give the same components as comparing all pairs in each bucket.

    Each bucket member is first compared only with the most central member, the pivot, which connects a group of any
    size with one comparison per text. Later iterations pick pseudo-random pivots, to find groups that share their
    buckets with a more central group, until no pivot links to more than a few classes. All pairs that are still in
    different classes are then either verified or pruned by a bound, so no link is missed.
    """
    members = sketches.selectExpr(
        "explode(buckets) AS bucket",
        "text_id",
        "text_id AS node",
        "total",
        "shared AS reach",
        "centrality AS priority",
    )
    link_dfs, component_dfs = [], []
    for iteration in count():
        unresolved = workspace.hold(
            buckets.filter_unresolved_members(members, likeness)
        )
        link_dfs.append(
            links := workspace.hold(
                _verified(
                    buckets.generate_pivot_pairs(unresolved, likeness),
                    sketches,
                    likeness,
                )
            )
        )
        remaining = unresolved.filter("text_id <> pivot.text_id AND size > 2")
        groups = (
            links.groupBy("root").agg(F.count("*").alias("size"))
            if iteration
            else remaining
        )
        if groups.filter(F.col("size") > buckets.SMALL_GROUP_SIZE).count() == 0:
            break
        component_dfs = [
            workspace.hold(
                connected_components(
                    union_all([*component_dfs, links["node", "root"]]), workspace
                )
            )
        ]
        updated_columns = {
            "node": F.coalesce("root", "node"),
            "priority": F.xxhash64("bucket", "text_id", F.lit(iteration)),
        }
        members = lookup_join(remaining, component_dfs[0], ["node"]).withColumns(
            updated_columns
        )
    pairs = buckets.generate_remaining_pairs(
        buckets.split_crowded(remaining, sketches, likeness, workspace),
        sketches,
        likeness,
    )
    return union_all(
        [*link_dfs, workspace.hold(_verified(pairs, sketches, likeness))]
    ).select("one", "other", "similarity")


def _verified(
    pairs: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the most similar text pair ``(one, other)`` per class pair ``(node, root)``, if it reaches the threshold."""
    pairs = pairs.distinct()
    for side in ("one", "other"):
        vectors = sketches.selectExpr(
            f"text_id AS {side}", f"struct(total, shingles, weights) AS {side}_vector"
        )
        pairs = lookup_join(pairs, vectors, [side], "inner")
    # Mark the UDF nondeterministic so that Spark does not evaluate it twice, for the filter and for the projection.
    similarity = F.arrow_udf(_weighted_jaccard, "double").asNondeterministic()(
        "one_vector", "other_vector"
    )
    matches = pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= likeness.floor
    )
    best_links = matches.groupBy("node", "root").agg(
        F.expr("max(struct(similarity, one, other)) AS link")
    )
    return best_links.select("node", "root", "link.*")


def _weighted_jaccard(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    def unpack_vectors(vectors: pa.Array):
        for total, shingles, weights in zip(*vectors.flatten()):
            yield total.as_py(), shingles.values.to_numpy(), weights.values.to_numpy()

    similarities = []
    for (total, shingles, weights), (other_total, other_shingles, other_weights) in zip(
        unpack_vectors(firsts), unpack_vectors(seconds)
    ):
        indices = np.searchsorted(other_shingles, shingles) % len(other_shingles)
        overlap = np.minimum(weights, other_weights[indices]).sum(
            where=other_shingles[indices] == shingles, dtype=float
        )
        similarities.append(min(overlap / (total + other_total - overlap), 1.0))
    return pa.array(similarities, pa.float64())
