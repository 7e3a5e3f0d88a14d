-- Each review record under the product of its visit.
SELECT record_id, scrape_id, user_id, p.item_id, item_name
FROM review_records JOIN product_records p USING (scrape_id)
WHERE p.item_id IS NOT NULL
