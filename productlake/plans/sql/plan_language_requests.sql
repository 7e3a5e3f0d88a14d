-- One request per opening that neither the stored tags nor the recorded replies settle, in the order of sending.
WITH openings AS (SELECT review_id, coalesce(left(review_text, 100), '') AS query_text FROM reviews),
within_quota AS (
    SELECT * FROM reply_statuses
    QUALIFY NOT bool_or(status = 'quota') OVER (PARTITION BY batch_id ORDER BY received_at, reply_id)
),
tags AS (
    SELECT review_id, detected_language FROM first_tags
    UNION ALL
    SELECT review_id, reply ->> '$.results[0].language_name'
    FROM within_quota ANTI JOIN review_languages USING (review_id)
    WHERE status IN ('ok', 'no_result')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at, reply_id) = 1
),
answered AS (
    SELECT query_text FROM openings JOIN tags USING (review_id)
    GROUP BY query_text, detected_language
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY query_text)
),
unanswered AS (
    SELECT min(review_id) AS review_id, query_text, count(DISTINCT review_id) AS reviews, count(reply_id) AS failures
    FROM openings
    LEFT JOIN (SELECT * FROM reply_statuses WHERE status IN ('error', 'malformed')) USING (review_id)
    ANTI JOIN tags USING (review_id) ANTI JOIN answered USING (query_text)
    GROUP BY query_text
)
SELECT request_no, request_no // 1000 AS session_no, review_id, query_text, reviews, failures
FROM (SELECT *, row_number() OVER (ORDER BY failures, reviews DESC, review_id) - 1 AS request_no FROM unanswered)
