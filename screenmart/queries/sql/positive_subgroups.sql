WITH people AS (
    SELECT is_positive, ['age_band=' || age_band, 'born_with_jaundice=' || born_with_jaundice, 'country=' || country,
                         'ethnicity=' || ethnicity, 'family_history=' || family_history, 'gender=' || gender,
                         'respondent=' || respondent, 'used_app_before=' || used_app_before] AS traits
    FROM {{banded_screenings}}
),
profiles AS (SELECT traits, count(*) AS n, count(*) FILTER (is_positive) AS p FROM people GROUP BY ALL),
everyone AS (SELECT sum(n) AS all_rows, sum(p) AS all_positives FROM profiles),
choices AS (
    SELECT [place FOR place IN range(1, 9) IF (mask >> (place - 1)) & 1 = 1] AS places
    FROM range(256) masks(mask)
    WHERE bit_count(mask) BETWEEN 1 AND 3
),
subgroups AS (
    SELECT list_select(traits, places) AS chosen, CAST(sum(n) AS BIGINT) AS total, CAST(sum(p) AS BIGINT) AS positives
    FROM profiles, choices
    WHERE list_count(chosen) = len(chosen)
    GROUP BY chosen
)
SELECT array_to_string(chosen, ' & ') AS conditions, CAST(len(chosen) AS INT) AS n_conditions, total, positives,
       (positives / total) / (all_positives / all_rows) AS lift
FROM subgroups, everyone
WHERE all_positives > 0 AND 200 * total >= all_rows AND 2 * positives * all_rows >= 3 * total * all_positives
