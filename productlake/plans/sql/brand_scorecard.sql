-- Products, current dollar prices and ratings per brand.
WITH branded AS (
    SELECT item_id, lower(regexp_replace(coalesce(item_brand, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '',
        'g')) AS brand FROM products
),
current_prices AS (
    SELECT item_id, last(price ORDER BY scrape_timestamp, price_id) AS price FROM dated_prices
    WHERE currency_type = 'USD' GROUP BY ALL
)
SELECT *
FROM (SELECT brand, count(*) AS product_count, avg(price) AS mean_price FROM branded
    LEFT JOIN current_prices USING (item_id) GROUP BY ALL)
JOIN (
    SELECT brand, count(review_id) AS review_count, avg(stars) AS mean_rating FROM branded
    LEFT JOIN rated_reviews USING (item_id) GROUP BY ALL
) USING (brand)
