SELECT CAST(row_number() OVER (ORDER BY group_1, group_2 NULLS FIRST) AS INT) AS position,
       group_1 AS age_band, group_2 AS gender, total, positives, pct_positive
FROM {{analysis_report}}
WHERE question = 'age_gender'
