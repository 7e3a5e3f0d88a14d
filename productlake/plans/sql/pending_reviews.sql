-- The untagged reviews within one run's budget.
SELECT review_id, left(review_text, 100) AS query_text, coalesce(length(review_text) > 100, false) AS was_cut
FROM reviews ANTI JOIN review_languages USING (review_id)
ORDER BY review_id LIMIT 500000
