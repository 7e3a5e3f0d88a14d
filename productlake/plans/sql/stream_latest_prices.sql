-- The latest and lowest price of each series over the stored history and the scraped records.
SELECT item_id, currency_type, last(o.price ORDER BY moment, is_record, id) AS price, max(moment) AS observed_at,
    min(o.price) AS lowest_price, count(*) AS observations
FROM (
    SELECT item_id, currency_type, price, scrape_timestamp AS moment, false AS is_record, price_id AS id
    FROM dated_prices
    UNION ALL
    SELECT item_id, currency_type, price, scraped_at, true, scrape_id FROM product_records
    WHERE item_id IS NOT NULL AND currency_type IS NOT NULL AND price > 0 AND isfinite(price)
) o
GROUP BY item_id, currency_type
