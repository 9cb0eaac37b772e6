SELECT 'bronze' AS layer, count(years) AS n, min(years) AS min_age, max(years) AS max_age, avg(years) AS mean_age
FROM (
    SELECT try_cast(age AS DOUBLE) AS years
    FROM screening_raw
    WHERE regexp_full_match(age, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
UNION ALL SELECT 'silver', count(age), min(age), max(age), avg(age) FROM {{silver_clean}}
