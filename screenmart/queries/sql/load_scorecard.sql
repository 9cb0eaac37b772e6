SELECT source_file, ingested_at, raw_rows, count(*) AS clean_rows, raw_rows - clean_rows AS rows_removed,
       clean_rows - count(age) AS missing_age,
       clean_rows - count(ethnicity) AS missing_ethnicity,
       clean_rows - count(respondent) AS missing_respondent,
       count(*) FILTER (score_mismatch) AS score_mismatches
FROM {{silver_clean}}
JOIN (SELECT source_file, ingested_at, count(*) AS raw_rows FROM screening_raw GROUP BY ALL)
    USING (source_file, ingested_at)
GROUP BY source_file, ingested_at, raw_rows
