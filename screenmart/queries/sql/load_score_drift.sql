WITH counts AS (
    SELECT source_file, ingested_at, score, count(*) AS n
    FROM {{silver_clean}}
    WHERE score BETWEEN 0 AND 10
    GROUP BY ALL
),
grid AS (
    SELECT source_file, ingested_at, score, coalesce(n, 0) AS own,
           (SELECT coalesce(sum(n), 0) FROM counts e
            WHERE e.score = g.score AND e.ingested_at < g.ingested_at) AS earlier
    FROM (SELECT *, unnest(range(11)) AS score FROM (SELECT DISTINCT source_file, ingested_at FROM counts)) g
    LEFT JOIN counts USING (source_file, ingested_at, score)
),
sized AS (
    SELECT *, CAST(sum(own) OVER same_load AS BIGINT) AS n_rows,
           CAST(sum(earlier) OVER same_load AS BIGINT) AS baseline_rows
    FROM grid
    WINDOW same_load AS (PARTITION BY source_file, ingested_at)
)
SELECT source_file, ingested_at, n_rows, baseline_rows,
       sum(abs(own / n_rows - earlier / nullif(baseline_rows, 0))) / 2 AS distance
FROM sized
GROUP BY ALL
