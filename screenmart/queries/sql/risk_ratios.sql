WITH strata AS (
    SELECT factor, count(*) AS n, count(*) FILTER (has_it) AS n1, count(*) FILTER (NOT has_it) AS n0,
           count(*) FILTER (has_it AND is_positive) AS p1, count(*) FILTER (NOT has_it AND is_positive) AS p0
    FROM (UNPIVOT {{banded_screenings}} ON family_history, born_with_jaundice, used_app_before
          INTO NAME factor VALUE has_it)
    GROUP BY factor, age_band, gender, country
)
SELECT factor, CAST(coalesce(sum(n1), 0) AS BIGINT) AS exposed, CAST(coalesce(sum(n0), 0) AS BIGINT) AS unexposed,
       (sum(p1) / nullif(exposed, 0)) / nullif(sum(p0) / nullif(unexposed, 0), 0) AS crude_ratio,
       sum(p1 * n0 / n) / nullif(sum(p0 * n1 / n), 0) AS adjusted_ratio
FROM unnest(['family_history', 'born_with_jaundice', 'used_app_before']) names(factor)
LEFT JOIN strata USING (factor)
GROUP BY factor
