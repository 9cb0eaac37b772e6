WITH answers AS (
    SELECT is_positive, item_sum, unnest(range(1, 11)) AS item,
           unnest([a1, a2, a3, a4, a5, a6, a7, a8, a9, a10]) AS answer
    FROM {{fully_answered}}
)
SELECT CAST(item AS INT) AS item_no, count(answer) AS n, avg(answer) AS share_yes,
       avg(answer) FILTER (is_positive) AS share_yes_positive,
       avg(answer) FILTER (NOT is_positive) AS share_yes_negative,
       CASE WHEN count(DISTINCT answer) > 1 AND count(DISTINCT item_sum - answer) > 1
            THEN corr(answer, item_sum - answer) END AS rest_correlation
FROM range(1, 11) items(item)
LEFT JOIN answers USING (item)
GROUP BY item
