"""Parse recorded replies from a remote language detection service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import first_per_key, lookup_join

# Error code returned by the service when the quota is exceeded.
QUOTA_ERROR_CODE = 104

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``status`` (ok, no_result, quota, error or malformed), ``language_name``, ``percentage`` and ``error_code``.

    The service ranks its results, so only the first is used. Unknown fields are ignored, even if duplicated, and
    only integer values are accepted as error codes.
    """

    def parse_json(json_col: Column | str, schema: str) -> Column:
        return F.from_json(json_col, schema, STRICT_JSON_OPTIONS)

    # Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the body in an array
    # with its hash as a sentinel: the hash is the second element only if the body is exactly one JSON value.
    wrapped_body = parse_json(
        F.expr("'[' || body || ',' || xxhash64(body) || ']'"), "array<string>"
    )
    # Parse each field separately so that a type mismatch in one does not affect the others.
    parsed = replies.withColumns(
        {
            "is_json": F.get(wrapped_body, 1) == F.xxhash64("body").cast("string"),
            "success": parse_json("body", "success boolean")["success"],
            "results": parse_json("body", "results array<string>")["results"],
            "code": parse_json("body", "error struct<code: double>")["error"]["code"],
        }
    )
    status_expr = f"""CASE WHEN is_json IS NOT TRUE OR success IS NULL THEN 'malformed'
        WHEN success AND array_size(results) > 0 THEN 'ok'
        WHEN success THEN 'no_result' WHEN code = {QUOTA_ERROR_CODE} THEN 'quota' ELSE 'error' END"""
    return parsed.selectExpr("*", f"{status_expr} AS status").selectExpr(
        *replies.columns,
        "status",
        "IF(status = 'ok', get_json_object(body, '$.results[0].language_name'), NULL) AS language_name",
        "IF(status = 'ok', try_cast(get_json_object(body, '$.results[0].percentage') AS double), NULL) AS percentage",
        "IF(status IN ('quota', 'error') AND code = rint(code), try_cast(code AS int), NULL) AS error_code",
    )


def filter_within_quota(classified_replies: DataFrame) -> DataFrame:
    """Keep the replies received before each batch's first quota error."""
    quota_cutoffs = (
        classified_replies.filter("status = 'quota'")
        .groupBy("batch_id")
        .agg(F.expr("min(struct(received_at, reply_id)) AS ended"))
    )
    return (
        lookup_join(classified_replies, quota_cutoffs, ["batch_id"])
        .filter("ended IS NULL OR struct(received_at, reply_id) < ended")
        .drop("ended")
    )


def extract_tags(classified_replies: DataFrame) -> DataFrame:
    """Return one tag per review from its earliest successful reply; a reply with no result gives a null language."""
    successful_replies = (
        filter_within_quota(classified_replies)
        .filter("status IN ('ok', 'no_result')")
        .selectExpr(
            "review_id",
            "received_at",
            "reply_id AS source_id",
            "language_name AS detected_language",
            "try_cast(round(percentage) AS int) AS certainty_percentage",
        )
    )
    return first_per_key(
        successful_replies, ["review_id"], ["received_at", "source_id"]
    ).drop("received_at")
