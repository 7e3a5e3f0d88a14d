-- Each rule that a scraped record breaks.
WITH items AS (SELECT item_id FROM products UNION SELECT item_id FROM product_records WHERE is_valid)
SELECT * FROM (
    SELECT 'scraped_products' AS feed, scrape_id AS source_id, unnest([
        CASE WHEN item_id IS NULL THEN 'no_item_id' END,
        CASE WHEN item_name IS NULL THEN 'no_name' END,
        CASE WHEN item_url IS NULL THEN 'no_url' END,
        CASE WHEN coalesce(len(path), 0) = 0 THEN 'no_category' WHEN NOT is_sound THEN 'bad_category' END,
        CASE WHEN price <> 0 AND currency_type IS NULL THEN 'unknown_currency' END]) AS reason
    FROM product_records
    UNION ALL
    SELECT 'scraped_reviews', record_id, unnest([
        CASE WHEN r.item_id IS NULL THEN 'no_item_id' WHEN i.item_id IS NULL THEN 'unknown_item' END,
        CASE WHEN user_id IS NULL THEN 'no_user_id' END,
        CASE WHEN post_timestamp IS NULL THEN 'no_time' END])
    FROM review_records r LEFT JOIN items i ON i.item_id = r.item_id
)
WHERE reason IS NOT NULL
