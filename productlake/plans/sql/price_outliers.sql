-- The prices more than ten times above or below their series' median.
SELECT price_id, item_id, currency_type, price, median_price
FROM real_prices JOIN (
    SELECT item_id, currency_type, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM real_prices GROUP BY item_id, currency_type HAVING count(*) >= 3
) USING (item_id, currency_type)
WHERE price > 10 * median_price OR 10 * price < median_price
