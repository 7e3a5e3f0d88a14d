-- The fresh records that have a fresh record on every earlier page of their visit.
WITH fresh AS (
    SELECT record_id, scrape_id, item_id, page_no FROM review_records LEFT JOIN marks USING (item_id)
    WHERE item_id IS NOT NULL AND page_no BETWEEN 0 AND 9 AND (mark IS NULL OR post_timestamp > mark)
)
SELECT * FROM fresh f
WHERE page_no = (
    SELECT count(DISTINCT page_no) FROM fresh e WHERE e.scrape_id = f.scrape_id AND e.item_id = f.item_id
        AND e.page_no < f.page_no
)
