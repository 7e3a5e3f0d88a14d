-- What a load of both record feeds adds to each table, and what it refuses for each reason.
WITH sound AS (SELECT * FROM product_records WHERE is_sound),
items AS (SELECT item_id FROM products UNION SELECT item_id FROM product_records WHERE is_valid),
added AS (
    SELECT tier || '_categories' AS table_name FROM (
        SELECT 'main' AS tier, path[1].id FROM sound
        UNION SELECT 'middle', path[2].id FROM sound WHERE len(path) > 1
        UNION SELECT 'granular', path[-1].id FROM sound
        EXCEPT SELECT tier, category_id FROM categories)
    UNION ALL SELECT 'products' FROM items ANTI JOIN products USING (item_id)
    UNION ALL SELECT 'product_categories'
    FROM (SELECT item_id, path[-1].id FROM sound JOIN items USING (item_id) EXCEPT FROM product_categories)
    UNION ALL SELECT 'prices' FROM product_records JOIN items USING (item_id)
    WHERE price <> 0 AND isfinite(price) AND currency_type IS NOT NULL
    UNION ALL SELECT 'reviews' FROM review_records JOIN items USING (item_id) LEFT JOIN marks USING (item_id)
    WHERE user_id IS NOT NULL AND post_timestamp > coalesce(mark, '-infinity')
    GROUP BY item_id, user_id
),
refused AS (
    SELECT unnest([
        CASE WHEN item_id IS NULL THEN 'no_item_id' END,
        CASE WHEN item_name IS NULL THEN 'no_name' END,
        CASE WHEN item_url IS NULL THEN 'no_url' END,
        CASE WHEN coalesce(len(path), 0) = 0 THEN 'no_category' WHEN NOT is_sound THEN 'bad_category' END,
        CASE WHEN price <> 0 AND currency_type IS NULL THEN 'unknown_currency' END,
        CASE WHEN NOT isfinite(price) THEN 'bad_price' END]) AS reason
    FROM product_records
    UNION ALL
    SELECT unnest([
        CASE WHEN r.item_id IS NULL THEN 'no_item_id' WHEN i.item_id IS NULL THEN 'unknown_item' END,
        CASE WHEN user_id IS NULL THEN 'no_user_id' END,
        CASE WHEN post_timestamp IS NULL THEN 'no_time' END])
    FROM review_records r LEFT JOIN items i ON i.item_id = r.item_id
)
SELECT table_name, NULL AS reason, count(*) AS rows_added FROM added GROUP BY table_name
UNION ALL SELECT 'quarantined_records', reason, count(*) FROM refused WHERE reason IS NOT NULL GROUP BY reason
