-- The earliest usable reply for each untagged review.
SELECT review_id, reply_id, reply ->> '$.results[0].language_name' AS detected_language,
    try_cast(round(try_cast(reply ->> '$.results[0].percentage' AS DOUBLE)) AS INT) AS certainty_percentage
FROM (SELECT * FROM reply_statuses QUALIFY NOT bool_or(status = 'quota') OVER (PARTITION BY batch_id ORDER BY
    received_at, reply_id))
SEMI JOIN reviews USING (review_id) ANTI JOIN review_languages USING (review_id)
WHERE status IN ('ok', 'no_result')
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at, reply_id) = 1
