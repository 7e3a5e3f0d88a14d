-- The reviews that are newer than everything stored or scraped before them.
WITH marked AS (
    SELECT *, greatest(mark, max(post_timestamp) OVER (
        PARTITION BY item_id ORDER BY scraped_at RANGE BETWEEN UNBOUNDED PRECEDING
            AND CURRENT ROW EXCLUDE GROUP)) AS mark_before
    FROM review_records LEFT JOIN marks USING (item_id)
    WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND post_timestamp IS NOT NULL
)
SELECT item_id, user_id, record_id, scraped_at, post_timestamp FROM marked
WHERE mark_before IS NULL OR post_timestamp > mark_before
QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at, record_id) = 1
