SELECT field_name, old_value, coalesce(standard, old_value) AS new_value, standard IS NOT NULL AS listed, n_rows
FROM (
    SELECT *, (SELECT min(canonical) FROM category_aliases a
               WHERE a.field_name = v.field_name AND lower(a.spelling) = lower(v.old_value)) AS standard
    FROM (
        SELECT field_name, old_value, count(*) AS n_rows
        FROM (UNPIVOT {{silver_clean}} ON gender, ethnicity, country, respondent INTO NAME field_name VALUE old_value)
        GROUP BY ALL
    ) v
)
