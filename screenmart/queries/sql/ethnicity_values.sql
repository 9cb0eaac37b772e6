SELECT layer, CAST(row_number() OVER (PARTITION BY layer ORDER BY ethnicity NULLS FIRST) AS INT) AS position,
       ethnicity, count(*) AS n_rows
FROM (
    SELECT 'bronze' AS layer, ethnicity FROM screening_raw
    UNION ALL SELECT 'silver', ethnicity FROM {{silver_clean}}
)
GROUP BY layer, ethnicity
