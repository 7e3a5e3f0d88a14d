-- The 50 newest products of each category.
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY first_seen_at DESC, item_id))::INT AS seq,
    item_id, item_name, first_seen_at
FROM product_categories JOIN products USING (item_id)
QUALIFY seq <= 50
