-- The earliest record of each review that is newer than everything stored for its product.
SELECT item_id, user_id, left(user_name, 100) AS user_name, left(review_title, 300) AS review_title,
    CASE WHEN review_rating SIMILAR TO '[0-9]{1,9}' THEN review_rating::INT END AS review_rating,
    left(review_attributes, 200) AS review_attributes, review_text, post_timestamp
FROM review_records s SEMI JOIN products USING (item_id)
WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
    AND NOT EXISTS (FROM marks m WHERE m.item_id = s.item_id AND m.mark >= s.post_timestamp)
QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at, record_id) = 1
