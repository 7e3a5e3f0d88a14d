-- Scraped category names and parents that differ from the stored ones.
WITH entries AS (
    SELECT scraped_at, unnest(['main', 'middle', 'granular']) AS tier,
        unnest([path[1].id, path[2].id, path[3].id]) AS category_id,
        unnest([path[1].name, path[2].name, path[3].name]) AS name, unnest([NULL, path[1].id, path[2].id]) AS parent
    FROM product_records
),
claims AS (
    SELECT tier, category_id, scraped_at, unnest(['name', 'parent']) AS field,
        unnest([left(name, 100), parent]) AS seen_value,
        unnest([category_name, parent_category_id]) AS stored_value
    FROM entries JOIN categories USING (tier, category_id)
)
SELECT tier, category_id, field, seen_value, stored_value, count(*) AS records, max(scraped_at) AS last_seen_at
FROM claims WHERE seen_value IS NOT NULL AND seen_value IS DISTINCT FROM stored_value
GROUP BY ALL
