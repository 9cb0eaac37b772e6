WITH located AS (FROM {{banded_screenings}} LEFT JOIN countries USING (country)),
level_0 AS (
    SELECT *, 0 AS n_hidden, count(*) OVER (PARTITION BY age_band, gender, region_name, country, ethnicity) AS alike
    FROM located
),
level_1 AS (
    SELECT * REPLACE (1 AS n_hidden, count(*) OVER (PARTITION BY age_band, gender, region_name, country) AS alike)
    FROM (FROM level_0 WHERE alike < 10)
),
level_2 AS (
    SELECT * REPLACE (2 AS n_hidden, count(*) OVER (PARTITION BY age_band, gender, region_name) AS alike)
    FROM (FROM level_1 WHERE alike < 10)
),
level_3 AS (
    SELECT * REPLACE (3 AS n_hidden, count(*) OVER (PARTITION BY age_band, gender) AS alike)
    FROM (FROM level_2 WHERE alike < 10)
)
SELECT n_hidden, age_band, gender,
       CASE WHEN n_hidden < 3 THEN region_name END AS region_name,
       CASE WHEN n_hidden < 2 THEN country END AS country,
       CASE WHEN n_hidden < 1 THEN ethnicity END AS ethnicity,
       a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, score, born_with_jaundice, family_history, is_positive
FROM (FROM level_0 UNION ALL FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3)
WHERE alike >= 10
