SELECT try_cast(group_1 AS BOOLEAN) AS family_history, total, pct_positive
FROM {{analysis_report}}
WHERE question = 'family_history'
