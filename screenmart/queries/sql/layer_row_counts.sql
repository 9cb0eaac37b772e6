SELECT 'bronze.screening_raw' AS table_name, count(*) AS n_rows FROM screening_raw
UNION ALL SELECT 'silver.screening_clean', count(*) FROM {{silver_clean}}
