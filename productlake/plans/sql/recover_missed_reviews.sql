-- The unstored reviews that are not newer than their product's mark.
SELECT item_id, user_id, record_id, post_timestamp,
    CASE WHEN post_timestamp = mark THEN 'tie' ELSE 'older' END AS reason
FROM review_records JOIN marks USING (item_id) ANTI JOIN reviews USING (item_id, user_id)
WHERE user_id IS NOT NULL AND post_timestamp <= mark
QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at, record_id) = 1
