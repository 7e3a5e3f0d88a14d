WITH usable AS (SELECT *, date_trunc('month', scrape_timestamp)::DATE AS rate_month FROM dated_prices),
levels AS (
    SELECT item_id, currency_type, rate_month, list_sort(list(price))[(count(*) + 1) // 2] AS price
    FROM usable
    GROUP BY ALL
),
rates AS (
    SELECT own.currency_type, rate_month, list_sort(list(own.price / usd.price))[(count(*) + 1) // 2] AS rate
    FROM levels own JOIN levels usd USING (item_id, rate_month)
    WHERE usd.currency_type = 'USD'
    GROUP BY ALL
),
rated AS (
    SELECT price_id, r.rate_month, rate
    FROM usable u ASOF JOIN rates r ON u.currency_type = r.currency_type AND u.rate_month >= r.rate_month
)
SELECT price_id, item_id, currency_type, rate_month, rate, price / rate AS usd_price
FROM prices LEFT JOIN rated USING (price_id)
