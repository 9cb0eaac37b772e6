WITH starts AS (
    SELECT person_id, family_history, taken_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS cutoff
    FROM {{submissions_upsert}}
    WHERE person_id IS NOT NULL AND is_positive AND taken_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY taken_at, submission_id) = 1
),
waits AS (
    SELECT *,
           (SELECT min(assessed_at) FROM assessments a
            WHERE a.person_id = starts.person_id AND assessed_at >= taken_at AND assessed_at < cutoff) AS ended_at
    FROM starts
),
days AS (
    SELECT family_history,
           CAST((epoch_us(coalesce(ended_at, cutoff)) - epoch_us(taken_at)) // 86400000000 AS INT) AS wait_days,
           count(ended_at) AS n_assessed,
           count(*) - count(ended_at) AS n_censored
    FROM waits
    GROUP BY ALL
),
risks AS (
    SELECT *,
           CAST(sum(n_assessed + n_censored) OVER (PARTITION BY family_history ORDER BY wait_days DESC) AS BIGINT)
               AS at_risk
    FROM days
)
SELECT family_history, wait_days, at_risk, n_assessed, n_censored,
       product(1 - n_assessed / at_risk) OVER (PARTITION BY family_history ORDER BY wait_days) AS still_waiting
FROM risks
