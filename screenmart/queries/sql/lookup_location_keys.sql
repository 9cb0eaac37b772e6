SELECT *, CAST(dense_rank() OVER (ORDER BY country NULLS FIRST, ethnicity NULLS FIRST) AS INT) AS location_id
FROM {{silver_clean}}
