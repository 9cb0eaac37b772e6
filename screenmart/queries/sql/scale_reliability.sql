SELECT country, count(*) AS n, avg(item_sum) AS mean_sum,
       10 / 9 * (1 - (var_pop(a1) + var_pop(a2) + var_pop(a3) + var_pop(a4) + var_pop(a5) + var_pop(a6)
                      + var_pop(a7) + var_pop(a8) + var_pop(a9) + var_pop(a10)) / nullif(var_pop(item_sum), 0)) AS alpha
FROM {{fully_answered}}
GROUP BY country
