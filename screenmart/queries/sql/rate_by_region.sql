SELECT region_name, total, positives, ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive,
       CASE WHEN adults > 0 THEN 1e6 * total / adults END AS per_million
FROM (
    SELECT region_name, count(*) AS total, count(*) FILTER (is_positive) AS positives
    FROM {{silver_clean}}
    LEFT JOIN countries USING (country)
    GROUP BY ALL
)
LEFT JOIN (SELECT region_name, sum(adults) AS adults FROM countries GROUP BY ALL) USING (region_name)
