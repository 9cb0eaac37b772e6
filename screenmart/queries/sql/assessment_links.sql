WITH screenings AS (
    FROM {{dated_submissions}}
    QUALIFY submission_id = max(submission_id) OVER (PARTITION BY person_id, taken_at)
)
SELECT assessment_id, assessed_at,
       CASE WHEN lower(diagnosis) IN ('yes', 'y', '1') THEN true
            WHEN lower(diagnosis) IN ('no', 'n', '0') THEN false END AS confirmed,
       submission_id, score, is_positive
FROM assessments a
ASOF LEFT JOIN screenings s ON a.person_id = s.person_id AND a.assessed_at >= s.taken_at
