-- The first stored copy of each site review, with the first tag of any copy.
WITH kept AS (
    SELECT min(review_id) AS review_id, item_id, user_id, count(DISTINCT review_id) AS copies, min(tag_id) AS tag_id
    FROM reviews LEFT JOIN review_languages USING (review_id)
    GROUP BY item_id, user_id, CASE WHEN user_id = 0 THEN reviews.review_id END
)
SELECT kept.*, detected_language FROM kept LEFT JOIN review_languages USING (tag_id)
