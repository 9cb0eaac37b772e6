SELECT * EXCLUDE (message_id, submission_id, revision, withdrawn, person_id, taken_at, received_at),
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingested_at, 'submissions' AS source_file
FROM submissions
