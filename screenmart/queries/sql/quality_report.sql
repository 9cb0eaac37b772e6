WITH clean AS (SELECT * RENAME (country AS contry_of_res, respondent AS relation) FROM {{silver_clean}}),
raw_categories AS (SELECT gender, ethnicity, contry_of_res, age_desc, relation FROM screening_raw),
clean_categories AS (SELECT gender, ethnicity, contry_of_res, age_desc, relation FROM clean),
sentinels AS (
    SELECT count(CASE WHEN trim(COLUMNS(['age', 'ethnicity', 'relation']), ' ') = '?' THEN 1 END) FROM screening_raw
),
quoted AS (SELECT count(CASE WHEN regexp_matches(COLUMNS(*), '^''|''$') THEN 1 END) FROM raw_categories),
distinct_before AS (SELECT count(DISTINCT COLUMNS(*)) FROM raw_categories),
distinct_after AS (SELECT count(DISTINCT COLUMNS(*)) FROM clean_categories)
SELECT 'completeness' AS quality_dimension, 'sentinels' AS check_name, name AS column_name, value AS n
FROM (UNPIVOT sentinels ON COLUMNS(*))
UNION ALL SELECT 'consistency', 'quoted', * FROM (UNPIVOT quoted ON COLUMNS(*))
UNION ALL SELECT 'consistency', 'distinct_before', * FROM (UNPIVOT distinct_before ON COLUMNS(*))
UNION ALL SELECT 'consistency', 'distinct_after', * FROM (UNPIVOT distinct_after ON COLUMNS(*))
UNION ALL SELECT 'accuracy', 'out_of_range', 'age', count(*) FROM screening_raw
          WHERE regexp_full_match(age, ' *[+-]?[0-9]+ *') AND try_cast(age AS DOUBLE) NOT BETWEEN 15 AND 100
UNION ALL SELECT 'accuracy', 'score_mismatches', 'result', count(*) FROM clean WHERE score_mismatch
UNION ALL SELECT 'uniqueness', 'duplicates_removed', '*', (SELECT count(*) FROM screening_raw) - count(*) FROM clean
UNION ALL SELECT 'outliers', 'box_outliers', 'age', n_outliers FROM {{age_box_stats}}
