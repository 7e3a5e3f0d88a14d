-- The stored reviews that the latest record of their site review changes.
WITH latest AS (
    SELECT * FROM review_records WHERE user_id <> 0
    QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at DESC, record_id DESC) = 1
),
compared AS (
    SELECT review_id, r AS old,
        coalesce(left(l.review_title, 300), r.review_title) AS review_title,
        coalesce(l.review_text, r.review_text) AS review_text,
        coalesce(l.post_timestamp, r.post_timestamp) AS post_timestamp,
        CASE WHEN l.review_rating IN ('1', '2', '3', '4', '5') THEN l.review_rating::INT ELSE r.review_rating END
            AS review_rating
    FROM reviews r JOIN latest l USING (item_id, user_id)
)
SELECT * EXCLUDE (old), review_text IS DISTINCT FROM old.review_text AS text_changed,
    CASE WHEN text_changed THEN (SELECT count(*) FROM review_languages t WHERE t.review_id = compared.review_id)
        ELSE 0 END AS tags_removed
FROM compared
WHERE (review_title, review_text, post_timestamp, review_rating)
    IS DISTINCT FROM (old.review_title, old.review_text, old.post_timestamp, old.review_rating)
