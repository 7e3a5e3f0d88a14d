-- Each product's reviews in pages of five, newest first.
SELECT *, page_no < max(page_no) OVER (PARTITION BY item_id) AS has_next
FROM (
    SELECT review_id, item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY post_timestamp DESC NULLS LAST,
            review_id DESC) AS recency_rank,
        (recency_rank - 1) // 5 AS page_no
    FROM reviews
)
