-- Products, reviews and mean rating of every category.
WITH granular AS (SELECT category_id AS leaf, parent_category_id AS parent FROM categories WHERE tier = 'granular'),
leaves(tier, category_id, leaf) AS (
    SELECT 'granular', leaf, leaf FROM granular
    UNION SELECT 'middle', parent, leaf FROM granular
    UNION SELECT 'main', leaf, leaf FROM granular WHERE parent IS NULL
    UNION SELECT 'main', parent_category_id, leaf FROM granular JOIN categories ON tier = 'middle'
        AND category_id = parent
),
members AS (SELECT DISTINCT tier, l.category_id, item_id FROM leaves l JOIN product_categories p
    ON p.category_id = leaf)
SELECT tier, category_id, count(DISTINCT item_id) AS product_count, count(review_id) AS review_count,
    avg(stars) AS mean_rating
FROM categories LEFT JOIN members USING (tier, category_id) LEFT JOIN rated_reviews USING (item_id)
GROUP BY ALL
