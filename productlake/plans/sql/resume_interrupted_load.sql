-- What loading the product records month by month adds in each month.
WITH records AS (SELECT *, date_trunc('month', scraped_at)::DATE AS month_start FROM product_records),
arrivals AS (
    SELECT item_id, min(month_start) AS added_in FROM records ANTI JOIN products USING (item_id) WHERE is_valid
    GROUP BY item_id
)
SELECT month_start, count(*) AS records,
    count(DISTINCT item_id) FILTER (added_in = month_start) AS products_added,
    count(*) FILTER (price <> 0 AND isfinite(price) AND currency_type IS NOT NULL
        AND (added_in <= month_start OR item_id IN (SELECT item_id FROM products))) AS prices_added
FROM records LEFT JOIN arrivals USING (item_id)
GROUP BY month_start
