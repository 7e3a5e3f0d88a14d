-- Month-on-month price change per main category.
WITH closing AS (
    SELECT item_id, currency_type, date_trunc('month', scrape_timestamp)::DATE AS month_start,
        last(price ORDER BY scrape_timestamp, price_id) AS price
    FROM dated_prices GROUP BY ALL
)
SELECT main_category_id, c.month_start, count(*) AS matched, geomean(c.price / b.price) AS price_ratio,
    count(*) FILTER (c.price > b.price) AS risen, count(*) FILTER (c.price < b.price) AS fallen
FROM closing c JOIN closing b USING (item_id, currency_type) JOIN product_mains USING (item_id)
WHERE b.month_start + INTERVAL 1 MONTH = c.month_start
GROUP BY ALL
