SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed, raw_duplicate_groups
FROM (
    SELECT (SELECT count(*) FROM screening_raw) AS rows_before,
           (SELECT count(*) FROM {{silver_clean}}) AS rows_after,
           (SELECT count(*) FROM {{duplicate_groups}}) AS raw_duplicate_groups
)
