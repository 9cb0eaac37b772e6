SELECT concat_ws(',', if(age IS NULL, 'age', NULL), if(gender IS NULL, 'gender', NULL),
                 if(ethnicity IS NULL, 'ethnicity', NULL), if(born_with_jaundice IS NULL, 'born_with_jaundice', NULL),
                 if(family_history IS NULL, 'family_history', NULL), if(country IS NULL, 'country', NULL),
                 if(used_app_before IS NULL, 'used_app_before', NULL), if(respondent IS NULL, 'respondent', NULL))
           AS missing_columns,
       count(*) AS total,
       ((200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score))) / 100 AS avg_score,
       ((2000 * count(*) FILTER (is_positive) + total) // (2 * total)) / 10 AS pct_positive
FROM {{silver_clean}}
GROUP BY missing_columns
