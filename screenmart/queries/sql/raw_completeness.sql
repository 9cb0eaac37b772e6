SELECT column_name, n_missing, 100 * n_missing / nullif((SELECT count(*) FROM screening_raw), 0) AS pct_missing
FROM (
    UNPIVOT (
        SELECT count(*) - count(nullif(trim(CAST(COLUMNS(* EXCLUDE (ingested_at, source_file)) AS VARCHAR), ' '), '?'))
        FROM screening_raw
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
