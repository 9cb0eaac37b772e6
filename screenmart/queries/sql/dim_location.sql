SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, ethnicity NULLS FIRST) AS INT) AS location_id, *
FROM (SELECT DISTINCT ethnicity, country FROM {{silver_clean}})
