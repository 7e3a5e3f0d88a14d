-- The rows of an export that have all their parents, and those that do not.
WITH main AS (SELECT category_id FROM categories WHERE tier = 'main'),
middle AS (SELECT category_id FROM categories WHERE tier = 'middle' AND parent_category_id IN (FROM main)),
granular AS (
    SELECT category_id FROM categories
    WHERE tier = 'granular' AND (parent_category_id IS NULL OR parent_category_id IN (FROM middle))
),
items AS (SELECT item_id FROM products WHERE granular_cat_id IN (FROM granular)),
kept_reviews AS (SELECT review_id FROM reviews WHERE item_id IN (FROM items)),
verdicts(table_name, kept) AS (
    SELECT 'main_categories', true FROM main
    UNION ALL SELECT 'middle_categories', category_id IN (FROM middle) FROM categories WHERE tier = 'middle'
    UNION ALL SELECT 'granular_categories', category_id IN (FROM granular) FROM categories WHERE tier = 'granular'
    UNION ALL SELECT 'products', item_id IN (FROM items) FROM products
    UNION ALL SELECT 'product_categories', item_id IN (FROM items) AND category_id IN (FROM granular)
    FROM product_categories
    UNION ALL SELECT 'prices', item_id IN (FROM items) FROM prices
    UNION ALL SELECT 'reviews', item_id IN (FROM items) FROM reviews
    UNION ALL SELECT 'review_languages', review_id IN (FROM kept_reviews) FROM review_languages
    UNION ALL SELECT unnest(['main_categories', 'middle_categories', 'granular_categories', 'products',
        'product_categories', 'prices', 'reviews', 'review_languages']), NULL
)
SELECT table_name, count(*) FILTER (kept) AS imported, count(*) FILTER (NOT kept) AS rejected
FROM verdicts GROUP BY table_name
