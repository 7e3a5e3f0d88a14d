-- Monthly and running review counts and mean ratings.
SELECT item_id, date_trunc('month', post_timestamp)::DATE AS month_start, count(*) AS review_count,
    count(*) FILTER (stars <= 2) AS low_reviews, avg(stars) AS mean_rating,
    (sum(count(*)) OVER to_date)::BIGINT AS running_count,
        sum(sum(stars)) OVER to_date / sum(count(*)) OVER to_date AS running_mean
FROM (SELECT * FROM rated_reviews QUALIFY user_id = 0
    OR review_id = min(review_id) OVER (PARTITION BY item_id, user_id))
WHERE stars IS NOT NULL AND post_timestamp IS NOT NULL
GROUP BY item_id, month_start
WINDOW to_date AS (PARTITION BY item_id ORDER BY month_start)
