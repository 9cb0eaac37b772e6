WITH contents AS (
    SELECT {ingested_at: ingested_at, source_file: source_file} AS own,
           struct_pack(*COLUMNS(* EXCLUDE (source_file, ingested_at))) AS content
    FROM {{silver_clean}}
),
origins AS (
    SELECT own, origin, count(*) AS n
    FROM (SELECT own, min(own) OVER (PARTITION BY content) AS origin FROM contents)
    GROUP BY ALL
),
totals AS (
    SELECT own, CAST(sum(n) AS BIGINT) AS clean_rows, CAST(sum(if(origin = own, 0, n)) AS BIGINT) AS repeated_rows
    FROM origins
    GROUP BY own
),
main AS (
    FROM origins WHERE origin <> own QUALIFY row_number() OVER (PARTITION BY own ORDER BY n DESC, origin) = 1
)
SELECT totals.own.source_file, totals.own.ingested_at, clean_rows, repeated_rows,
       origin.source_file AS main_file, origin.ingested_at AS main_ingested_at, n AS main_rows
FROM totals
LEFT JOIN main USING (own)
