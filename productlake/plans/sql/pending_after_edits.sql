-- The reviews that never had a tag, and those whose latest record brings another text.
WITH latest AS (
    SELECT * FROM review_records WHERE user_id <> 0
    QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT review_id, CASE WHEN tag_id IS NULL THEN 'never_tagged' ELSE 'rewritten' END AS reason
FROM reviews r LEFT JOIN first_tags USING (review_id) LEFT JOIN latest l USING (item_id, user_id)
WHERE tag_id IS NULL OR coalesce(l.review_text, r.review_text) IS DISTINCT FROM r.review_text
