WITH messages AS (FROM submissions)
FROM {{latest_forms}}
