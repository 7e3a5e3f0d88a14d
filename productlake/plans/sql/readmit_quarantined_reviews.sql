-- The unstored reviews of the products that only the product feed brings.
SELECT item_id, user_id, record_id, review_text, post_timestamp
FROM review_records ANTI JOIN products USING (item_id) ANTI JOIN reviews USING (item_id, user_id)
WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
    AND item_id IN (SELECT item_id FROM product_records WHERE is_valid)
QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at, record_id) = 1
