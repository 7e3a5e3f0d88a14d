WITH visited AS (
    SELECT item_id, first_seen_at,
        greatest(first_seen_at, (SELECT max(scrape_timestamp) FROM prices WHERE item_id = p.item_id)) AS last_visit_at
    FROM products p
),
changes AS (
    SELECT item_id FROM dated_prices
    QUALIFY price <> lag(price) OVER (PARTITION BY item_id, currency_type ORDER BY scrape_timestamp, price_id)
),
paced AS (
    SELECT *,
        (SELECT count(*) FROM changes WHERE item_id = v.item_id) AS price_changes,
        (SELECT count(DISTINCT nullif(user_id, 0)) + count(*) FILTER (user_id = 0) FROM reviews
            WHERE item_id = v.item_id AND post_timestamp::DATE BETWEEN first_seen_at::DATE AND last_visit_at::DATE
        ) AS reviews_gained,
        max(last_visit_at::DATE) OVER () - last_visit_at::DATE AS idle_days
    FROM visited v
)
SELECT item_id, last_visit_at, price_changes, reviews_gained,
    (price_changes + reviews_gained) * idle_days / (last_visit_at::DATE - first_seen_at::DATE + 1) AS expected_missed,
    row_number() OVER (ORDER BY expected_missed DESC, last_visit_at, item_id) AS visit_order
FROM paced
