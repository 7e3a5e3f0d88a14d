-- One price observation per visit of a stored product.
SELECT scrape_id, item_id, price, currency_type, scraped_at AS scrape_timestamp,
    CASE WHEN discount SIMILAR TO '[0-9]+' THEN try_cast(discount AS FLOAT) END AS discount_percentage
FROM product_records SEMI JOIN products USING (item_id)
WHERE price <> 0 AND isfinite(price) AND currency_type IS NOT NULL
