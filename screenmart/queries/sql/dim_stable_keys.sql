SELECT row_number() OVER (ORDER BY first_run, country NULLS FIRST, ethnicity NULLS FIRST, age NULLS FIRST,
                                   gender NULLS FIRST, respondent NULLS FIRST) AS profile_id,
       *
FROM (
    SELECT country, ethnicity, age, gender, respondent,
           min(CASE WHEN ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END) AS first_run
    FROM {{silver_clean}}
    GROUP BY ALL
)
