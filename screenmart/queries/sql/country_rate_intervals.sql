WITH rates AS (
    SELECT country, count(*) AS total, count(*) FILTER (is_positive) AS positives, positives / total AS rate,
           (rate + 3.8416 / (2 * total)) / (1 + 3.8416 / total) AS centre,
           1.96 * sqrt(rate * (1 - rate) / total + 3.8416 / (4 * total * total)) / (1 + 3.8416 / total) AS margin,
           sum(positives) OVER () / sum(total) OVER () AS overall
    FROM {{silver_clean}}
    GROUP BY country
)
SELECT country, total, positives, rate,
       if(positives = 0, 0, centre - margin) AS rate_low,
       if(positives = total, 1, centre + margin) AS rate_high,
       CASE WHEN rate_low > overall THEN 'above' WHEN rate_high < overall THEN 'below' ELSE 'unclear' END AS verdict
FROM rates
