-- The untagged reviews that open like tagged ones, of which over half agree.
WITH openings AS (SELECT review_id, coalesce(left(review_text, 100), '') AS query_text FROM reviews),
answers AS (
    SELECT query_text, detected_language, min(certainty_percentage) AS certainty_percentage
    FROM openings JOIN first_tags USING (review_id)
    GROUP BY query_text, detected_language
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY query_text)
)
SELECT review_id, detected_language, certainty_percentage
FROM openings JOIN answers USING (query_text) ANTI JOIN review_languages USING (review_id)
