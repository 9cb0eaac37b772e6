WITH newest AS (
    FROM {{dated_submissions}}
    WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY taken_at DESC, submission_id DESC) = 1
)
SELECT person_id, submission_id, taken_at, country, family_history, age,
       row_number() OVER (PARTITION BY country
                          ORDER BY family_history IS TRUE DESC, age DESC NULLS LAST, taken_at, person_id) AS position
FROM newest
WHERE is_positive
  AND NOT EXISTS (FROM assessments a WHERE a.person_id = newest.person_id AND a.assessed_at >= newest.taken_at)
