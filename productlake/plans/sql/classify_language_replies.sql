-- The outcome of each reply of the language service.
SELECT reply_id, review_id, status,
    CASE WHEN status = 'ok' THEN reply ->> '$.results[0].language_name' END AS language_name,
    CASE WHEN status = 'ok' THEN try_cast(reply ->> '$.results[0].percentage' AS DOUBLE) END AS percentage,
    CASE WHEN status IN ('quota', 'error') AND code = round(code) THEN try_cast(code AS INT) END AS error_code
FROM reply_statuses
