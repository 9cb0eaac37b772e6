-- The fact without its own key, whose values are arbitrary.
SELECT demographics_id, family_health_id, location_id, test_context_id,
       a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, score, is_positive
FROM {{silver_clean}} s
JOIN {{dim_demographics}} d
    ON s.age IS NOT DISTINCT FROM d.age AND s.gender IS NOT DISTINCT FROM d.gender
JOIN {{dim_family_health}} f
    ON s.born_with_jaundice IS NOT DISTINCT FROM f.born_with_jaundice
   AND s.family_history IS NOT DISTINCT FROM f.family_history
JOIN {{dim_location}} l
    ON s.ethnicity IS NOT DISTINCT FROM l.ethnicity AND s.country IS NOT DISTINCT FROM l.country
JOIN {{dim_test_context}} t
    ON s.respondent IS NOT DISTINCT FROM t.respondent
   AND s.used_app_before IS NOT DISTINCT FROM t.used_app_before
   AND s.age_desc IS NOT DISTINCT FROM t.age_desc
