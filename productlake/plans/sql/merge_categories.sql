-- The stored categories and the earliest offer of each one that is not stored.
WITH offers AS (
    SELECT scraped_at, scrape_id, unnest(['main', 'middle', 'granular']) AS tier,
        unnest([path[1], path[2], path[-1]]) AS category, unnest([NULL, path[1].id, path[2].id]) AS parent_id
    FROM product_records WHERE is_sound
)
SELECT tier, category_id, category_name, category_url, parent_category_id, false AS is_new
FROM categories
UNION ALL
SELECT tier, category.id, left(category.name, 100), left(category.url, 200), parent_id, true
FROM offers o
WHERE category IS NOT NULL AND NOT EXISTS (FROM categories c WHERE c.tier = o.tier AND c.category_id = o.category.id)
QUALIFY row_number() OVER (PARTITION BY tier, category.id ORDER BY scraped_at, scrape_id) = 1
