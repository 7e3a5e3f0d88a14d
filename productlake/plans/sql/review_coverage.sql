-- Reviews shown by the shop against reviews stored.
WITH shown AS (
    SELECT item_id, last(customer_reviews_count ORDER BY scraped_at, scrape_id)::BIGINT AS scraped
    FROM product_records WHERE customer_reviews_count SIMILAR TO '[0-9]{1,9}' GROUP BY item_id
),
kept AS (
    SELECT item_id, count(DISTINCT nullif(user_id, 0)) + count(*) FILTER (user_id = 0) AS n FROM reviews
    GROUP BY item_id
)
SELECT item_id, coalesce(scraped, customer_reviews_count) AS shown_reviews, coalesce(n, 0) AS stored_reviews,
    CASE WHEN shown_reviews IS NOT NULL THEN greatest(shown_reviews - stored_reviews, 0) END AS missing_reviews
FROM products LEFT JOIN shown USING (item_id) LEFT JOIN kept USING (item_id)
