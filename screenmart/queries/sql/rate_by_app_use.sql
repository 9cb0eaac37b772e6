SELECT try_cast(group_1 AS BOOLEAN) AS used_app_before, total, avg_score, pct_positive
FROM {{analysis_report}}
WHERE question = 'used_app_before'
