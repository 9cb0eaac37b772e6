SELECT * EXCLUDE (ingested_at, source_file), count(*) AS n_copies
FROM screening_raw
GROUP BY ALL
HAVING count(*) > 1
