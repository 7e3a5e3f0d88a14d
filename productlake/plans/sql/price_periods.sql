-- The periods in which a series' price stays the same.
WITH moments AS (
    SELECT * FROM dated_prices QUALIFY price_id = max(price_id) OVER (PARTITION BY item_id, currency_type,
        scrape_timestamp)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_id, currency_type ORDER BY scrape_timestamp)
        - row_number() OVER (PARTITION BY item_id, currency_type, price ORDER BY scrape_timestamp) AS island
    FROM moments
),
periods AS (
    SELECT item_id, currency_type, price, island, min(scrape_timestamp) AS valid_from, count(*) AS observations
    FROM islands GROUP BY ALL
)
SELECT item_id, currency_type, valid_from, lead(valid_from) OVER series AS valid_to, price, observations,
    price / lag(price) OVER series AS change_ratio
FROM periods
WINDOW series AS (PARTITION BY item_id, currency_type ORDER BY valid_from)
