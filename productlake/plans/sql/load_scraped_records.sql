-- What a load of both record feeds adds to each of the seven tables.
WITH sound AS (SELECT * FROM product_records WHERE is_sound),
items AS (SELECT item_id FROM products UNION SELECT item_id FROM product_records WHERE is_valid),
new_categories AS (
    SELECT 'main' AS tier, path[1].id FROM sound
    UNION SELECT 'middle', path[2].id FROM sound WHERE len(path) > 1
    UNION SELECT 'granular', path[-1].id FROM sound
    EXCEPT SELECT tier, category_id FROM categories
)
SELECT t || '_categories' AS table_name,
    (SELECT count(*) FROM categories WHERE tier = t) AS rows_before,
    (SELECT count(*) FROM new_categories WHERE tier = t) AS rows_added
FROM (VALUES ('main'), ('middle'), ('granular')) tiers(t)
UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM items) - count(*) FROM products
UNION ALL SELECT 'product_categories', (SELECT count(*) FROM product_categories), count(*)
FROM (SELECT item_id, path[-1].id FROM sound JOIN items USING (item_id) EXCEPT SELECT item_id, category_id
    FROM product_categories)
UNION ALL SELECT 'prices', (SELECT count(*) FROM prices), count(*)
FROM product_records JOIN items USING (item_id) WHERE price <> 0 AND isfinite(price) AND currency_type IS NOT NULL
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), count(DISTINCT (item_id, user_id))
FROM review_records JOIN items USING (item_id) LEFT JOIN marks USING (item_id)
WHERE user_id IS NOT NULL AND post_timestamp > coalesce(mark, '-infinity')
