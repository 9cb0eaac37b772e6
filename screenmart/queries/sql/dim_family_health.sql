SELECT CAST(row_number() OVER (ORDER BY born_with_jaundice NULLS FIRST, family_history NULLS FIRST) AS INT)
           AS family_health_id,
       *
FROM (SELECT DISTINCT born_with_jaundice, family_history FROM {{silver_clean}})
