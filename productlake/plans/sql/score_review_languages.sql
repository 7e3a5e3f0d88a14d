-- The likeliest language of each untagged review.
WITH untagged AS (SELECT review_id FROM reviews ANTI JOIN review_languages USING (review_id)),
totals AS (
    SELECT language_name, sum(occurrences) + (SELECT count(DISTINCT trigram) FROM trigram_counts) AS divisor
    FROM trigram_counts GROUP BY language_name
),
terms AS (
    SELECT review_id, trigram, unnest((SELECT list(language_name) FROM totals)) AS language_name
    FROM review_trigrams SEMI JOIN untagged USING (review_id) SEMI JOIN trigram_counts USING (trigram)
),
scores AS (
    SELECT review_id, language_name, sum(ln((coalesce(occurrences, 0) + 1) / divisor)) AS score,
        max(score) OVER (PARTITION BY review_id) AS top
    FROM terms JOIN totals USING (language_name) LEFT JOIN trigram_counts USING (language_name, trigram)
    GROUP BY review_id, language_name
),
winners AS (
    SELECT review_id, language_name AS detected_language, score,
        100 * exp(score - top) / sum(exp(score - top)) OVER (PARTITION BY review_id) AS percentage
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY score < top - 1e-9, language_name) = 1
)
SELECT * FROM untagged LEFT JOIN winners USING (review_id)
