SELECT ethnicity, count(*) AS total, count(*) FILTER (is_positive) AS positives,
       ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive
FROM {{silver_clean}}
GROUP BY ethnicity
