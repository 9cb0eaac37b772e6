SELECT * EXCLUDE (ingested_at, source_file, item_sum, score_mismatch) FROM {{banded_screenings}}
