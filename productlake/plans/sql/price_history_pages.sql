-- Each price series as ordered lists of at most 1,000 observations, with the prices of the whole series.
SELECT item_id, currency_type, page_no,
    list(struct_pack(scrape_timestamp, price, discount_percentage) ORDER BY scrape_timestamp, price_id) AS history,
    latest_price, lowest_price, highest_price
FROM (
    SELECT *, (row_number() OVER series - 1) // 1000 AS page_no, last(price) OVER series AS latest_price,
        min(price) OVER series AS lowest_price, max(price) OVER series AS highest_price
    FROM dated_prices
    WINDOW series AS (PARTITION BY item_id, currency_type ORDER BY scrape_timestamp, price_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
GROUP BY ALL
