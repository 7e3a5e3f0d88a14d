-- The stored reviews that differ from the last title, text, time and rating that any of their records shows.
WITH shown AS (
    SELECT item_id, user_id,
        left(arg_max(review_title, (scraped_at, record_id)), 300) AS review_title,
        arg_max(review_text, (scraped_at, record_id)) AS review_text,
        arg_max(post_timestamp, (scraped_at, record_id)) AS post_timestamp,
        (arg_max(review_rating, (scraped_at, record_id)) FILTER (review_rating IN ('1', '2', '3', '4', '5')))::INT
            AS review_rating
    FROM review_records WHERE user_id <> 0
    GROUP BY item_id, user_id
),
compared AS (
    SELECT review_id, r AS old,
        coalesce(s.review_title, r.review_title) AS review_title,
        coalesce(s.review_text, r.review_text) AS review_text,
        coalesce(s.post_timestamp, r.post_timestamp) AS post_timestamp,
        coalesce(s.review_rating, r.review_rating) AS review_rating
    FROM reviews r JOIN shown s USING (item_id, user_id)
)
SELECT * EXCLUDE (old), review_text IS DISTINCT FROM old.review_text AS text_changed
FROM compared
WHERE (review_title, review_text, post_timestamp, review_rating)
    IS DISTINCT FROM (old.review_title, old.review_text, old.post_timestamp, old.review_rating)
