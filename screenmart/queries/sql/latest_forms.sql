-- The current submissions according to the relation "messages".
WITH forms AS (
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY revision DESC, message_id DESC) = 1
)
SELECT * EXCLUDE (message_id, withdrawn, received_at) FROM {{cleaned_forms}} WHERE withdrawn IS NOT TRUE
