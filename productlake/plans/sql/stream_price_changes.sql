-- The scraped prices that differ from the one before.
SELECT scrape_id, item_id, currency_type,
    coalesce(lag(price) OVER (PARTITION BY item_id, currency_type ORDER BY scraped_at, scrape_id),
        stored_price) AS old_price,
    price AS new_price
FROM product_records LEFT JOIN (
    SELECT item_id, currency_type, last(price ORDER BY scrape_timestamp, price_id) AS stored_price
    FROM dated_prices GROUP BY ALL
) USING (item_id, currency_type)
WHERE item_id IS NOT NULL AND currency_type IS NOT NULL AND price > 0 AND isfinite(price)
QUALIFY old_price <> new_price
