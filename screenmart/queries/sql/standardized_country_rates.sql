SELECT country, count(*) AS total, count(*) FILTER (is_positive) AS positives, sum(stratum_rate) AS expected,
       positives / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(CAST(is_positive IS TRUE AS INT)) OVER (PARTITION BY age_band, gender, family_history) AS stratum_rate
    FROM {{banded_screenings}}
)
GROUP BY country
