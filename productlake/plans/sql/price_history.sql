-- Each price series as an ordered list.
SELECT item_id, currency_type,
    list(struct_pack(scrape_timestamp, price, discount_percentage) ORDER BY scrape_timestamp, price_id) AS history,
    last(price ORDER BY scrape_timestamp, price_id) AS latest_price, min(price) AS lowest_price,
        max(price) AS highest_price
FROM dated_prices
GROUP BY ALL
