"""Deduplicate language detection requests to save quota: send each distinct excerpt once and reuse its answer.

The service only receives a prefix of each review, so reviews with the same prefix share one query. Queries are keyed
by digest (the ``question`` column) and pre-aggregated before shuffling, so a very common phrase does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import (
    first_per_key,
    lookup_join,
    split_by_bloom_filter,
)
from productlake.operators.languages import TEXT_PREFIX
from productlake.operators.ordered import OrderedGroups, running_sum

DEFAULT_QUOTA = 1_000


def query_text() -> Column:
    """Return the review excerpt that is sent to the service. Null text becomes an empty string."""
    return F.coalesce(TEXT_PREFIX.excerpt(), F.lit(""))


def with_query_keys(reviews: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each review's id, query key (``question``), ``is_tagged``, and its first tag's language and certainty."""
    query_keys = reviews.select(
        "review_id", F.unhex(F.sha2(query_text(), 256)).alias("question")
    )
    tags = tags.select(
        "review_id", "tag_id", "detected_language", "certainty_percentage"
    )
    with_tags = query_keys.join(
        first_per_key(tags, ["review_id"], ["tag_id"]), "review_id", "left"
    )
    return with_tags.selectExpr("* EXCEPT (tag_id)", "tag_id IS NOT NULL AS is_tagged")


def get_cached_answers(queries: DataFrame) -> DataFrame:
    """Return each query's strict-majority language among its tagged reviews, if any, with that majority's lowest certainty.

    A tag with a null language also counts as an answer, since retrying would return no result either.
    """
    votes = queries.filter("is_tagged").groupBy("question", "detected_language")
    votes = votes.agg(
        F.expr("count(*) AS votes"),
        F.expr("min(certainty_percentage) AS certainty_percentage"),
    )
    top_votes = votes.groupBy("question").agg(
        F.expr("sum(votes) AS voters"),
        F.expr("max(struct(votes, detected_language, certainty_percentage)) AS best"),
    )
    return (
        top_votes.filter("2 * best.votes > voters")
        .select("question", "best.*")
        .drop("votes")
    )


def propagate_tags(queries: DataFrame) -> DataFrame:
    """(review_id, detected_language, certainty_percentage) for the untagged reviews whose question has an answer."""
    untagged = queries.filter("NOT is_tagged").select("review_id", "question")
    return lookup_join(
        untagged, get_cached_answers(queries), ["question"], "inner"
    ).drop("question")


def get_pending_queries(queries: DataFrame, failed_replies: DataFrame) -> DataFrame:
    """For each unanswered query, return the lowest review_id, count and total ``failures`` of its untagged reviews.

    Quota exhaustion is not caused by the text, so only errors and malformed replies count as failures.
    """
    failure_counts = (
        failed_replies.filter("status IN ('error', 'malformed')")
        .groupBy("review_id")
        .count()
    )
    untagged_by_query = (
        queries.filter("NOT is_tagged")
        .join(failure_counts, "review_id", "left")
        .groupBy("question")
    )
    agg_exprs = (
        "min(review_id) AS review_id",
        "count(*) AS reviews",
        "coalesce(sum(count), 0) AS failures",
    )
    return (
        untagged_by_query.agg(*map(F.expr, agg_exprs))
        .join(get_cached_answers(queries), "question", "left_anti")
        .drop("question")
    )


def batch_into_sessions(
    pending_queries: DataFrame, reviews: DataFrame, quota: int
) -> DataFrame:
    """Batch materialized pending queries into requests with zero-based ``request_no`` and ``session_no``, and ``query_text``.

    Requests are ordered by fewest failures, then by most reviews covered, so a text that repeatedly fails
    cannot exhaust the quota of every session. No query is dropped.
    """
    if quota < 1:
        raise ValueError("The quota must allow at least one request per session.")
    queue = pending_queries.selectExpr("*", "0 AS queue", "-reviews AS priority")
    numbered = OrderedGroups(
        queue, ["queue"], ["failures", "priority", "review_id"]
    ).running(queue, before={"request_no": running_sum()})
    query_texts, _ = split_by_bloom_filter(
        reviews.select("review_id", query_text().alias("query_text")),
        pending_queries.select("review_id"),
    )
    return numbered.join(query_texts, "review_id").selectExpr(
        "request_no",
        f"request_no DIV {quota} AS session_no",
        "review_id",
        "query_text",
        "reviews",
        "failures",
    )
