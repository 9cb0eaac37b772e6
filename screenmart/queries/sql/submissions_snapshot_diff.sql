WITH earlier AS (
    WITH messages AS (FROM submissions WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
    SELECT * EXCLUDE (revision, item_sum, score_mismatch) FROM {{latest_forms}}
),
later AS (SELECT * EXCLUDE (revision, item_sum, score_mismatch) FROM {{submissions_upsert}}),
compared AS (
    SELECT submission_id, o.form AS old_form, n.form AS new_form,
           o.is_positive AS old_positive, n.is_positive AS new_positive
    FROM (SELECT submission_id, is_positive, to_json(earlier) AS form FROM earlier) o
    FULL JOIN (SELECT submission_id, is_positive, to_json(later) AS form FROM later) n USING (submission_id)
    WHERE o.form IS DISTINCT FROM n.form
)
SELECT submission_id,
       CASE WHEN old_form IS NULL THEN 'added' WHEN new_form IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
       CASE WHEN change_type = 'revised' THEN array_to_string(list_sort(
           [name FOR name IN json_keys(new_form)
            IF json_extract_string(old_form, name) IS DISTINCT FROM json_extract_string(new_form, name)]), ',')
       END AS changed_columns,
       old_positive, new_positive
FROM compared
