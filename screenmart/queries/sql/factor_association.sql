WITH factors AS (
    SELECT is_positive, age_band, gender, ethnicity, country, respondent,
           CAST(COLUMNS(['born_with_jaundice', 'family_history', 'used_app_before']) AS VARCHAR)
    FROM {{banded_screenings}}
),
levels AS (
    SELECT factor, count(*) AS total, count(*) FILTER (is_positive) AS positives,
           total * sum(positives) OVER (PARTITION BY factor) / sum(total) OVER (PARTITION BY factor) AS expected
    FROM factors UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (is_positive))))
    GROUP BY factor, level
)
SELECT factor, count(total) AS n_levels, CAST(coalesce(sum(total), 0) AS BIGINT) AS n,
       sum((positives - expected) ** 2 / nullif(expected, 0)
           + (positives - expected) ** 2 / nullif(total - expected, 0)) AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM unnest(['age_band', 'gender', 'ethnicity', 'country', 'respondent', 'born_with_jaundice', 'family_history',
             'used_app_before']) names(factor)
LEFT JOIN levels USING (factor)
GROUP BY factor
