-- Each product's newest review time, its reviews and those tied at that time.
SELECT item_id, mark, count(review_id) AS stored_reviews, count(*) FILTER (post_timestamp = mark) AS at_mark
FROM (SELECT item_id FROM products UNION SELECT item_id FROM reviews)
LEFT JOIN marks USING (item_id) LEFT JOIN reviews USING (item_id)
GROUP BY ALL
