SELECT CAST(grouping(age_band, gender, family_history, born_with_jaundice) AS INT) AS pooled,
       age_band, gender, family_history, born_with_jaundice,
       count(*) AS total, count(*) FILTER (is_positive) AS positives,
       ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive
FROM {{banded_screenings}}
GROUP BY CUBE (age_band, gender, family_history, born_with_jaundice)
HAVING total > 0
