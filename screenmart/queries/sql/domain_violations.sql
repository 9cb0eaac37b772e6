SELECT column_name, bad_value, count(*) AS n_rows
FROM (
    UNPIVOT (SELECT CAST(COLUMNS('^(a[0-9]+|score|gender|respondent|age_desc)$') AS VARCHAR) FROM {{silver_clean}})
    ON COLUMNS(*) INTO NAME column_name VALUE bad_value
)
WHERE NOT CASE column_name
    WHEN 'score' THEN try_cast(bad_value AS INT) BETWEEN 0 AND 10
    WHEN 'gender' THEN bad_value IN ('m', 'f')
    WHEN 'respondent' THEN bad_value IN ('Self', 'Parent', 'Health care professional', 'Relative', 'Others')
    WHEN 'age_desc' THEN bad_value = '18 and more'
    ELSE bad_value IN ('0', '1') END
GROUP BY ALL
