"""Candidate pair generation within buckets. All pruning bounds are exact, so they introduce no false negatives.

Each bucket member has its text's ``total`` weight, its current cluster as ``node``, and its ``reach``: an upper bound
on its weighted overlap with any text it must be compared with in that bucket. The member with the highest ``priority``
is the bucket's pivot. Members outside the pivot's cluster are called external members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.weighted_sketches import PARITY_WORDS, SimilarityConfig
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import lookup_join, union_all

SMALL_GROUP_SIZE = 16
TILE_SIDE = 256

_MEMBER_COLUMNS = ["bucket", "text_id", "node", "total", "reach", "priority"]
_IS_OUTSIDE_PIVOT_CLASS = "node <> pivot.node"


def filter_unresolved_members(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members of multi-cluster buckets whose overlap bound meets the threshold at the bucket's minimum weight."""
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("max(struct(priority, text_id, node, total, reach)) AS pivot"),
        F.expr("min(total) AS lightest"),
        F.expr("count(*) AS size"),
        F.expr("min(node) <> max(node) AS mixed"),
    )
    with_stats = lookup_join(
        members.select(_MEMBER_COLUMNS),
        bucket_stats.filter("mixed").drop("mixed"),
        ["bucket"],
        "inner",
    )
    return with_stats.filter(
        _can_meet_threshold(F.col("reach"), F.expr("total + lightest"), likeness)
    )


def generate_pivot_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each external member (``one``, in cluster ``node``) with its pivot (``other``, in cluster ``root``)."""
    is_candidate = _can_meet_threshold(
        F.least("reach", "pivot.reach"), F.expr("total + pivot.total"), likeness
    )
    pairs = members.filter(_IS_OUTSIDE_PIVOT_CLASS).filter(is_candidate)
    return pairs.selectExpr(
        "text_id AS one", "pivot.text_id AS other", "node", "pivot.node AS root"
    )


def split_crowded(
    members: DataFrame, sketches: DataFrame, likeness: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Split oversized buckets by prefix filtering, moving each text into one bucket for each of its rarest shingles.

    Pages built from the same template can skew a bucket without meeting the similarity threshold. With shingles ordered
    by rarity, all the overlap of two similar texts lies at or after their rarest shared shingle, so that shingle must
    be in a short prefix of each (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).

    A shingle gets its own bucket only if that adds no more comparisons than it saves. A text with a more frequent
    shingle in its prefix also stays in its original buckets, where it is compared with all others that have that shingle.
    """
    is_oversized = F.col("size") > SMALL_GROUP_SIZE
    if (oversized_members := members.filter(is_oversized)).isEmpty():
        return members
    text_stats = oversized_members.groupBy("text_id", "node", "total").agg(
        F.expr("min(lightest) AS lightest"),
        F.expr(f"sum(size) FILTER (WHERE {_IS_OUTSIDE_PIVOT_CLASS}) AS meetings"),
    )
    prefix = F.filter(
        "rarest",
        lambda shingle: _can_meet_threshold(
            shingle["reach"], F.expr("total + lightest"), likeness
        ),
    )
    prefixes = text_stats.join(sketches["text_id", "rarest"], "text_id").withColumn(
        "prefix", prefix
    )
    postings = work.hold(
        prefixes.selectExpr(
            "text_id",
            "node",
            "total",
            "meetings / size(prefix) AS saved",
            "inline(prefix) AS (bucket, reach)",
        )
    )
    # is_rare is null for shingles that no external member has; those cannot produce a pair.
    rarity_flags = postings.groupBy("bucket").agg(
        F.expr("count(*) <= avg(saved) AS is_rare")
    )
    postings = lookup_join(postings, rarity_flags, ["bucket"]).withColumn(
        "priority", F.xxhash64("bucket", "text_id")
    )
    retained = oversized_members.join(
        postings.filter("NOT is_rare"), "text_id", "left_semi"
    )
    rebucketed = union_all(
        df[_MEMBER_COLUMNS]
        for df in (members.filter(~is_oversized), retained, postings.filter("is_rare"))
    )
    return work.hold(filter_unresolved_members(work.hold(rebucketed), likeness))


def generate_remaining_pairs(
    members: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Pair external members with members of other clusters, pruning pairs by their overlap bounds.

    Each bucket's self-join is split into tiles to spread it across tasks. Every differing parity bit implies a shingle
    that only one of the two texts has, which gives an upper bound on their overlap.
    """
    sketch_stats = sketches.selectExpr(
        "text_id",
        "shared",
        "parities",
        "size(shingles) AS length",
        "array_min(weights) AS least",
    )
    grid_heights = (
        members.filter(_IS_OUTSIDE_PIVOT_CLASS)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") / TILE_SIDE).alias("height"))
    )
    tiled = lookup_join(members, grid_heights, ["bucket"], "inner").withColumn(
        "width", F.ceil(F.col("size") / TILE_SIDE)
    )
    tiled = tiled.join(sketch_stats, "text_id")
    external_members = tiled.filter(_IS_OUTSIDE_PIVOT_CLASS).selectExpr(
        "*",
        "pmod(xxhash64(text_id), height) AS down",
        "explode(sequence(0, width - 1)) AS across",
    )
    all_members = tiled.selectExpr(
        "*",
        "pmod(xxhash64(text_id), width) AS across",
        "explode(sequence(0, height - 1)) AS down",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.parities[{word}] ^ b.parities[{word}])"
        for word in range(PARITY_WORDS)
    )
    pairs = external_members.alias("a").join(
        all_members.alias("b"), ["bucket", "down", "across"]
    )
    pairs = pairs.filter("b.node = b.pivot.node OR b.node > a.node")
    for overlap_bound in (
        "least(a.reach, b.reach)",
        f"a.shared - a.least * ({hamming_distance} + a.length - b.length) / 2",
        f"b.shared - b.least * ({hamming_distance} + b.length - a.length) / 2",
    ):
        pairs = pairs.filter(
            _can_meet_threshold(
                F.expr(overlap_bound), F.expr("a.total + b.total"), likeness
            )
        )
    return pairs.selectExpr(
        "a.text_id AS one", "b.text_id AS other", "a.node", "b.node AS root"
    )


def _can_meet_threshold(
    overlap: Column, combined_weight: Column, likeness: SimilarityConfig
) -> Column:
    return overlap >= likeness.floor * (combined_weight - overlap)
