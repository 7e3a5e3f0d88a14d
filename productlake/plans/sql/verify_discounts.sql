-- Each advertised discount against the 30 days before it.
SELECT d.price_id, count(e.price) AS earlier_prices, min(e.price) AS earlier_low, max(e.price) AS earlier_high,
    CASE WHEN earlier_prices = 0 THEN 'unknown' WHEN d.price < earlier_low THEN 'new_low'
        WHEN d.price < earlier_high THEN 'lower' ELSE 'not_lower' END AS verdict
FROM dated_prices d
LEFT JOIN dated_prices e ON e.item_id = d.item_id AND e.currency_type = d.currency_type
    AND e.scrape_timestamp < d.scrape_timestamp AND e.scrape_timestamp >= d.scrape_timestamp - INTERVAL 30 DAYS
WHERE d.discount_percentage > 0 AND isfinite(d.discount_percentage)
GROUP BY d.price_id, d.price
