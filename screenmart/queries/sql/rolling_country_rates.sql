WITH days AS (
    SELECT country, calendar_date, count(*) AS total, count(*) FILTER (is_positive) AS positives
    FROM {{dated_submissions}}
    GROUP BY ALL
)
SELECT d.country, d.calendar_date, d.total,
       CAST(sum(recent.total) AS BIGINT) AS total_28, CAST(sum(recent.positives) AS BIGINT) AS positives_28,
       ((2000 * positives_28 + total_28) // (2 * total_28)) / 10 AS pct_positive_28
FROM days d
JOIN days recent
    ON recent.country IS NOT DISTINCT FROM d.country AND d.calendar_date - recent.calendar_date BETWEEN 0 AND 27
GROUP BY d.country, d.calendar_date, d.total
