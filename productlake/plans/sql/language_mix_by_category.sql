-- Reviews per main category and language.
SELECT main_category_id, CASE WHEN tag_id IS NULL THEN 'pending' ELSE coalesce(detected_language,
    'unknown') END AS review_language,
    count(*) AS review_count, count(*) / sum(count(*)) OVER (PARTITION BY main_category_id) AS share,
        avg(stars) AS mean_rating
FROM rated_reviews LEFT JOIN first_tags USING (review_id) LEFT JOIN product_mains USING (item_id)
GROUP BY main_category_id, review_language
