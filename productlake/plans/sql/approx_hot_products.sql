-- The products with at least one in a thousand of all reviews.
SELECT item_id, count(*) AS estimated_reviews, (SELECT count(*) FROM reviews) AS total_reviews
FROM reviews GROUP BY item_id HAVING 1000 * count(*) >= (SELECT count(*) FROM reviews)
