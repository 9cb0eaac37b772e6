SELECT country, ethnicity,
       CAST(row_number() OVER (PARTITION BY country ORDER BY total DESC, ethnicity NULLS FIRST) AS INT) AS position,
       total, positives, ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive,
       CAST(sum(total) OVER (PARTITION BY country) AS BIGINT) AS country_total
FROM (
    SELECT country, ethnicity, count(*) AS total, count(*) FILTER (is_positive) AS positives
    FROM {{silver_clean}}
    GROUP BY ALL
)
