-- Add-one smoothed trigram probabilities per language.
SELECT *, ln((occurrences + 1) / (
    sum(occurrences) OVER (PARTITION BY language_name) + (SELECT count(DISTINCT trigram)
        FROM trigram_counts))) AS log_prob
FROM trigram_counts
