-- DuckDB's levenshtein counts bytes, so each pair's code points are first mapped to single bytes.
WITH unlisted AS (
    SELECT country AS spelling, count(*) AS n_rows
    FROM {{silver_clean}}
    WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM countries)
    GROUP BY ALL
),
pairs AS (
    SELECT spelling, country,
           array_to_string(list_distinct(string_split(lower(spelling) || lower(country), '')), '') AS letters,
           array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], '') AS bytes
    FROM unlisted
    JOIN countries ON abs(length(lower(spelling)) - length(lower(country))) <= 2
),
nearest AS (
    SELECT spelling, country AS suggestion,
           CAST(levenshtein(translate(lower(spelling), letters, bytes),
                            translate(lower(country), letters, bytes)) AS INT) AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, country) = 1
)
FROM unlisted
LEFT JOIN nearest USING (spelling)
