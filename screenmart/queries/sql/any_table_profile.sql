WITH cells AS (
    SELECT column_name, cell.*,
           CASE WHEN cell.type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(cell.text AS DOUBLE) END AS number
    FROM (
        UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: CAST(COLUMNS(*) AS VARCHAR)} FROM lineitem)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
),
judged AS (
    SELECT *, text IS NULL OR trim(text, ' ') = '?' OR coalesce(isnan(number), false) AS missing FROM cells
)
SELECT column_name, count(missing) AS n_rows, count(*) FILTER (missing) AS n_missing,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END) FILTER (NOT missing) AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value
FROM (SELECT column_name FROM (DESCRIBE lineitem))
LEFT JOIN judged USING (column_name)
GROUP BY column_name
