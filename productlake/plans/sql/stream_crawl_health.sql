-- Fetches, failures and retries per hour and page kind.
SELECT date_trunc('hour', fetched_at) AS hour_start, page_kind, count(*) AS fetches,
    count(*) FILTER (coalesce(html, '') = '') AS empty_fetches,
    count(*) - count(DISTINCT (run_id, url, page_no)) AS repeat_fetches,
        coalesce(sum(length(html)), 0)::BIGINT AS html_chars
FROM (SELECT DISTINCT * FROM shop_pages)
GROUP BY ALL
