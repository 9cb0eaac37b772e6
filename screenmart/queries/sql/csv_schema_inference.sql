WITH cells AS (
    SELECT *, CAST(generate_subscripts(fields, 1) AS INT) AS position, unnest(fields) AS cell FROM {{upload_lines}}
),
types AS (
    SELECT file_name, position,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL)
                    THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                    THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false'))
                    THEN 'boolean' END AS fitting
    FROM cells
    WHERE flaw IS NULL AND cell <> ''
    GROUP BY ALL
)
SELECT file_name, position, cell AS raw_name, safe_names[position] AS safe_name,
       count(*) OVER (PARTITION BY file_name, safe_names[position]) > 1 AS clashes,
       coalesce(fitting, 'string') AS inferred_type
FROM cells
LEFT JOIN types USING (file_name, position)
WHERE is_header
