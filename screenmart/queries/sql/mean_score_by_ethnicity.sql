SELECT ethnicity, ((200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score))) / 100 AS avg_score
FROM {{silver_clean}}
GROUP BY ethnicity
