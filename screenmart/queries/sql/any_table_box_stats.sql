WITH measured AS (SELECT event_type AS kind, value FROM events WHERE isfinite(value)),
box AS (
    SELECT kind AS event_type, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM measured
    GROUP BY kind
)
SELECT box.*,
       least(min(q1), min(value) FILTER (value >= lower_fence)) AS whisker_low,
       greatest(max(q3), max(value) FILTER (value <= upper_fence)) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM box
JOIN measured ON kind IS NOT DISTINCT FROM event_type
GROUP BY ALL
