-- The last dollar price observed at or before each review.
SELECT review_id, r.item_id, review_rating, price_id, price, scrape_timestamp AS priced_at
FROM reviews r
LEFT JOIN dated_prices p ON p.item_id = r.item_id AND currency_type = 'USD' AND scrape_timestamp <= post_timestamp
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scrape_timestamp DESC, price_id DESC) = 1
