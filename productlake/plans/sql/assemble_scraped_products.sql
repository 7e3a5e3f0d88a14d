-- One nested product per visit.
SELECT scrape_id, item_id,
    CASE WHEN path[1].id IS NOT NULL THEN path[1] END AS main_category,
    CASE WHEN path[2].id IS NOT NULL THEN path[2] END AS middle_category,
    CASE WHEN path[3].id IS NOT NULL THEN path[3] ELSE coalesce(middle_category,
        main_category) END AS granular_category,
    CASE WHEN price <> 0 AND currency_symbol <> '' THEN struct_pack(price, currency_type,
        scraped_at) END AS price_record,
    coalesce((
        SELECT list(struct_pack(user_id, user_name, review_title, review_rating, review_attributes, review_text,
            post_timestamp)
            ORDER BY page_no, record_id)
        FROM review_records r WHERE r.scrape_id = p.scrape_id), []) AS reviews
FROM product_records p
