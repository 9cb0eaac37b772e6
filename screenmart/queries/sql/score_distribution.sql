SELECT score, count(*) AS total, count(*) FILTER (is_positive) AS positives,
       count(*) FILTER (NOT is_positive) AS negatives, total - count(is_positive) AS no_outcome,
       CASE WHEN score IS NOT NULL
            THEN 100 * sum(count(score)) OVER (ORDER BY score) / sum(count(score)) OVER () END AS pct_at_or_below
FROM {{silver_clean}}
GROUP BY score
