-- Each product's newest review time once the stored reviews are edited and then the newer ones are added.
WITH latest AS (
    SELECT * FROM review_records WHERE user_id <> 0
    QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at DESC, record_id DESC) = 1
),
edited AS (
    SELECT item_id, max(coalesce(l.post_timestamp, r.post_timestamp)) AS after_edits
    FROM reviews r LEFT JOIN latest l USING (item_id, user_id)
    GROUP BY item_id
),
added AS (
    SELECT * FROM review_records SEMI JOIN products USING (item_id) LEFT JOIN edited USING (item_id)
    WHERE user_id IS NOT NULL AND post_timestamp > coalesce(after_edits, '-infinity')
    QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY scraped_at, record_id) = 1
),
scraped AS (SELECT item_id, max(post_timestamp) AS newest FROM added GROUP BY item_id)
SELECT item_id, mark AS at_first, after_edits, greatest(after_edits, newest) AS after_load
FROM edited FULL JOIN scraped USING (item_id) LEFT JOIN marks USING (item_id)
