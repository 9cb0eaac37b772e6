SELECT CAST(row_number() OVER (ORDER BY total DESC, group_1 NULLS FIRST) AS INT) AS position,
       group_1 AS country, total, pct_positive
FROM {{analysis_report}}
WHERE question = 'country'
