WITH loads AS (
    SELECT source_file, ingested_at, count(*) AS n_rows, string_agg(content, '' ORDER BY content) AS content
    FROM (
        SELECT source_file, ingested_at,
               CAST(to_json(struct_pack(*COLUMNS(* EXCLUDE (source_file, ingested_at)))) AS VARCHAR) AS content
        FROM screening_raw
    )
    GROUP BY ALL
)
SELECT source_file, ingested_at, first(source_file) OVER alike AS first_file,
       first(ingested_at) OVER alike AS first_ingested_at, n_rows
FROM loads
WINDOW alike AS (PARTITION BY content ORDER BY ingested_at, source_file)
QUALIFY row_number() OVER alike > 1
