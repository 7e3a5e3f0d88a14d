-- Each product's latest name, brand and rating, and how they compare with the stored ones.
WITH applying AS (
    SELECT item_id, left(item_name, 200) AS item_name, left(brand, 50) AS item_brand,
        CASE WHEN rating SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN try_cast(rating AS FLOAT) END AS item_rating,
            scraped_at AS as_of
    FROM product_records r
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL
        AND NOT EXISTS (FROM products p WHERE p.item_id = r.item_id AND p.first_seen_at >= r.scraped_at)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY scraped_at DESC, scrape_id DESC) = 1
)
SELECT a.*, CASE WHEN p.item_id IS NULL THEN 'inserted'
    WHEN a.item_name <> p.item_name OR a.item_brand IS DISTINCT FROM p.item_brand
        OR a.item_rating IS DISTINCT FROM p.item_rating THEN 'updated' ELSE 'unchanged' END AS action
FROM applying a LEFT JOIN products p ON p.item_id = a.item_id
UNION ALL
SELECT item_id, item_name, item_brand, item_rating, first_seen_at, 'unchanged'
FROM products ANTI JOIN applying USING (item_id)
