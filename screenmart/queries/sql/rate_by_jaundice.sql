SELECT try_cast(group_1 AS BOOLEAN) AS born_with_jaundice, total, pct_positive
FROM {{analysis_report}}
WHERE question = 'born_with_jaundice'
