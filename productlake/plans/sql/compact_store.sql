-- The extent of each product's prices and reviews, which no compaction may change.
SELECT 'prices' AS table_name, item_id, count(*) AS row_count, min(price_id) AS lowest_id, max(price_id) AS highest_id,
    max(scrape_timestamp) AS latest_at
FROM prices GROUP BY ALL
UNION ALL
SELECT 'reviews', item_id, count(*), min(review_id), max(review_id), max(post_timestamp) FROM reviews GROUP BY ALL
