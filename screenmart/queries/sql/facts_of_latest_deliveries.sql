-- The fact after a backfill and an update, without its own key. "held" is what Silver holds after each run.
WITH held AS (
    SELECT *, 1 AS run
    FROM {{silver_clean}}
    WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
    UNION ALL SELECT *, 2 FROM {{silver_replace_files}}
),
first_runs AS (
    SELECT *,
           min(run) OVER (PARTITION BY age, gender) AS demographics_run,
           min(run) OVER (PARTITION BY born_with_jaundice, family_history) AS health_run,
           min(run) OVER (PARTITION BY country, ethnicity) AS location_run,
           min(run) OVER (PARTITION BY respondent, used_app_before, age_desc) AS context_run
    FROM held
)
SELECT CAST(dense_rank() OVER (ORDER BY demographics_run, age NULLS FIRST, gender NULLS FIRST) AS INT)
           AS demographics_id,
       CAST(dense_rank() OVER (ORDER BY health_run, born_with_jaundice NULLS FIRST, family_history NULLS FIRST) AS INT)
           AS family_health_id,
       CAST(dense_rank() OVER (ORDER BY location_run, country NULLS FIRST, ethnicity NULLS FIRST) AS INT)
           AS location_id,
       CAST(dense_rank() OVER (ORDER BY context_run, respondent NULLS FIRST, used_app_before NULLS FIRST,
                                        age_desc NULLS FIRST) AS INT) AS test_context_id,
       a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, score, is_positive, source_file
FROM first_runs
QUALIFY run = 2
