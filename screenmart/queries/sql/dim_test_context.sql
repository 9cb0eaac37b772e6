SELECT CAST(row_number() OVER in_order AS INT) AS test_context_id, *
FROM (SELECT DISTINCT respondent, used_app_before, age_desc FROM {{silver_clean}})
WINDOW in_order AS (ORDER BY respondent NULLS FIRST, used_app_before NULLS FIRST, age_desc NULLS FIRST)
