-- The pairs of categories that share products.
WITH links AS (SELECT *, count(*) OVER (PARTITION BY category_id) AS size FROM product_categories)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS shared_products,
    count(*) / a.size AS share_of_a, count(*) / b.size AS share_of_b
FROM links a JOIN links b ON a.item_id = b.item_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.size, b.size
