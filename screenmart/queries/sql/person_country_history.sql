WITH moves AS (
    SELECT *,
           country IS DISTINCT FROM lag(country) OVER (PARTITION BY person_id ORDER BY taken_at, submission_id) AS moved
    FROM {{submissions_upsert}}
    WHERE person_id IS NOT NULL AND taken_at IS NOT NULL AND country IS NOT NULL
),
runs AS (
    SELECT *,
           CAST(count(*) FILTER (moved) OVER (PARTITION BY person_id ORDER BY taken_at, submission_id) AS INT)
               AS version_no
    FROM moves
)
SELECT person_id, version_no, country, min(taken_at) AS valid_from,
       lead(min(taken_at)) OVER (PARTITION BY person_id ORDER BY version_no) AS valid_to, count(*) AS n_submissions
FROM runs
GROUP BY person_id, version_no, country
