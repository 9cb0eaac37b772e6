WITH ages AS (SELECT CAST(age AS DOUBLE) AS age FROM {{silver_clean}} WHERE age IS NOT NULL),
box AS (
    SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM ages
)
SELECT (SELECT count(*) FROM ages) AS n,
       *,
       least(q1, (SELECT min(age) FROM ages WHERE age >= lower_fence)) AS whisker_low,
       greatest(q3, (SELECT max(age) FROM ages WHERE age <= upper_fence)) AS whisker_high,
       (SELECT count(*) FROM ages WHERE age NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM box
