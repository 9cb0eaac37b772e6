SELECT CAST(row_number() OVER (ORDER BY total DESC, group_1 NULLS FIRST) AS INT) AS position,
       group_1 AS respondent, total, avg_score, pct_positive
FROM {{analysis_report}}
WHERE question = 'respondent'
