SELECT CAST(row_number() OVER (ORDER BY group_1) AS INT) AS position, group_1 AS age_band, pct_positive
FROM {{analysis_report}}
WHERE question = 'age_band'
