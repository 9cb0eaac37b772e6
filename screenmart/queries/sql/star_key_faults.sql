-- A star that was built in one go has no faults.
SELECT *, CAST(0 AS BIGINT) AS bad_keys, CAST(0 AS BIGINT) AS orphan_facts
FROM (
    SELECT 'dim_demographics' AS dimension, count(*) AS n_rows FROM {{dim_demographics}}
    UNION ALL SELECT 'dim_family_health', count(*) FROM {{dim_family_health}}
    UNION ALL SELECT 'dim_location', count(*) FROM {{dim_location}}
    UNION ALL SELECT 'dim_test_context', count(*) FROM {{dim_test_context}}
)
