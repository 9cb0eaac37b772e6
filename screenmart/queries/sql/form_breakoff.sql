WITH progress AS (
    SELECT score, is_positive,
           [item FOR item IN range(1, 11) IF [a1, a2, a3, a4, a5, a6, a7, a8, a9, a10][item] IS NOT NULL] AS answered
    FROM {{silver_clean}}
)
SELECT CAST(coalesce(list_max(answered), 0) AS INT) AS last_answered,
       CAST(coalesce(list_max(answered), 0) - len(answered) AS INT) AS skipped,
       count(*) AS total, count(*) FILTER (is_positive) AS positives,
       ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive,
       ((200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score))) / 100 AS avg_score
FROM progress
GROUP BY last_answered, skipped
