-- The stored links and the scraped ones whose two ends are stored.
SELECT item_id, category_id, bool_and(offered) AS is_new
FROM (
    SELECT item_id, category_id, false AS offered FROM product_categories
    UNION ALL
    SELECT item_id, path[-1].id, true FROM product_records SEMI JOIN products USING (item_id)
    WHERE is_sound AND path[-1].id IN (SELECT category_id FROM categories WHERE tier = 'granular')
)
GROUP BY ALL
