-- The stored products and the earliest valid record of each one that is not stored.
SELECT item_id, NULL::BIGINT AS scrape_id, first_seen_at, item_name, item_brand, granular_cat_id FROM products
UNION ALL
SELECT item_id, scrape_id, scraped_at, left(item_name, 200), left(brand, 50), path[-1].id
FROM product_records ANTI JOIN products USING (item_id)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY scraped_at, scrape_id) = 1
