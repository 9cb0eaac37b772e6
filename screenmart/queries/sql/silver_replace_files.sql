FROM {{silver_clean}}
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
