SELECT country, age_band, count(*) AS total, count(*) FILTER (is_positive) AS positives,
       ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive
FROM {{banded_screenings}}
WHERE respondent = 'Self' AND family_history
GROUP BY country, age_band
