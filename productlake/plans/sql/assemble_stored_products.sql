-- One nested document per stored product.
SELECT p.item_id, item_name, main.category_name AS main_name, m.category_name AS middle_name,
    g.category_name AS granular_name,
    coalesce((SELECT list(category_id ORDER BY category_id) FROM product_categories WHERE item_id = p.item_id),
        []) AS category_ids,
    coalesce((
        SELECT list(struct_pack(scrape_timestamp, price, currency_type, discount_percentage)
            ORDER BY scrape_timestamp NULLS FIRST, price_id)
        FROM prices WHERE item_id = p.item_id), []) AS price_history,
    coalesce((SELECT list(review_id ORDER BY review_id) FROM reviews WHERE item_id = p.item_id), []) AS review_ids
FROM products p
LEFT JOIN categories g ON g.tier = 'granular' AND g.category_id = p.granular_cat_id
LEFT JOIN categories m ON m.tier = 'middle' AND m.category_id = g.parent_category_id
LEFT JOIN product_mains pm ON pm.item_id = p.item_id
LEFT JOIN categories main ON main.tier = 'main' AND main.category_id = pm.main_category_id
