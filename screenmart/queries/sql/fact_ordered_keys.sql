SELECT row_number() OVER (
           ORDER BY ingested_at, source_file, a1 NULLS FIRST, a2 NULLS FIRST, a3 NULLS FIRST, a4 NULLS FIRST,
                    a5 NULLS FIRST, a6 NULLS FIRST, a7 NULLS FIRST, a8 NULLS FIRST, a9 NULLS FIRST,
                    a10 NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, ethnicity NULLS FIRST,
                    born_with_jaundice NULLS FIRST, family_history NULLS FIRST, country NULLS FIRST,
                    used_app_before NULLS FIRST, score NULLS FIRST, age_desc NULLS FIRST, respondent NULLS FIRST,
                    is_positive NULLS FIRST) AS screening_id,
       *
FROM {{silver_clean}}
