-- The mark that each visit meets when visits are stored one after another.
WITH records AS (SELECT * FROM review_records WHERE item_id IS NOT NULL AND user_id IS NOT NULL),
visits AS (
    SELECT scrape_id, item_id, greatest(mark, max(max(post_timestamp)) OVER (
        PARTITION BY item_id ORDER BY min(scraped_at), scrape_id ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING)) AS mark_before
    FROM records LEFT JOIN marks USING (item_id)
    GROUP BY scrape_id, item_id, mark
)
SELECT scrape_id, item_id, mark_before,
    count(*) FILTER (post_timestamp > coalesce(mark_before, '-infinity')) AS fresh,
    count(*) FILTER (post_timestamp = mark_before) AS tied,
    count(*) FILTER (post_timestamp < mark_before) AS stale,
    count(*) FILTER (post_timestamp IS NULL) AS undated
FROM records JOIN visits USING (scrape_id, item_id)
GROUP BY ALL
