-- Named subqueries that the other statements in this folder build on.
WITH product_records AS (
    SELECT *,
        coalesce(len(path) > 0 AND len(list_filter(path, lambda c: c.id IS NULL OR c.name IS NULL
            OR c.url IS NULL)) = 0,
            false) AS is_sound,
        is_sound AND item_id IS NOT NULL AND item_name IS NOT NULL AND item_url IS NOT NULL AS is_valid
    FROM (SELECT DISTINCT *, category_path[1:3] AS path FROM scraped_products)
    LEFT JOIN currency_symbols ON symbol = currency_symbol
),
review_records AS (SELECT DISTINCT * FROM scraped_reviews),
marks AS (SELECT item_id, max(post_timestamp) AS mark FROM reviews GROUP BY item_id),
rated_reviews AS (SELECT *, CASE WHEN review_rating BETWEEN 1 AND 5 THEN review_rating END AS stars FROM reviews),
first_tags AS (SELECT * FROM review_languages QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY tag_id) = 1),
real_prices AS (SELECT * FROM prices WHERE price > 0 AND isfinite(price)),
dated_prices AS (SELECT * FROM real_prices WHERE scrape_timestamp IS NOT NULL),
product_mains AS (
    SELECT p.item_id,
        CASE WHEN g.parent_category_id IS NULL THEN g.category_id ELSE m.parent_category_id END AS main_category_id
    FROM products p
    JOIN categories g ON g.tier = 'granular' AND g.category_id = p.granular_cat_id
    LEFT JOIN categories m ON m.tier = 'middle' AND m.category_id = g.parent_category_id
    WHERE main_category_id IS NOT NULL
),
review_trigrams AS (
    SELECT review_id, substring(opening, place, 3) AS trigram
    FROM (SELECT review_id, left(review_text, 100) AS opening, unnest(range(1, length(opening) - 1)) AS place
        FROM reviews)
),
trigram_counts AS (
    SELECT detected_language AS language_name, trigram, count(*) AS occurrences
    FROM review_trigrams JOIN first_tags USING (review_id)
    WHERE detected_language IS NOT NULL
    GROUP BY ALL
),
reply_statuses AS (
    SELECT *,
        CASE WHEN json_type(reply, '$.error.code') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (reply ->> '$.error.code')::DOUBLE END AS code,
        CASE WHEN json_type(reply, '$.success') IS DISTINCT FROM 'BOOLEAN' THEN 'malformed'
            WHEN (reply ->> '$.success') = 'true' AND json_array_length(reply, '$.results') > 0 THEN 'ok'
            WHEN (reply ->> '$.success') = 'true' THEN 'no_result'
            WHEN code = 104 THEN 'quota'
            ELSE 'error' END AS status
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM language_replies)
)
