SELECT CAST(a AS INT) AS item_a, CAST(b AS INT) AS item_b, count(answers) AS n,
       count(*) FILTER (answers[a] + answers[b] = 2) AS both_yes,
       CASE WHEN min(answers[a]) < max(answers[a]) AND min(answers[b]) < max(answers[b])
            THEN corr(answers[a], answers[b]) END AS correlation
FROM range(1, 11) firsts(a)
JOIN range(1, 11) seconds(b) ON a < b
LEFT JOIN (SELECT [a1, a2, a3, a4, a5, a6, a7, a8, a9, a10] AS answers FROM {{silver_clean}})
    ON answers[a] IN (0, 1) AND answers[b] IN (0, 1)
GROUP BY a, b
