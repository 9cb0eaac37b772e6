SELECT * EXCLUDE (ingested_at, source_file) REPLACE (
    CASE WHEN trim(age, ' ') <> '?' THEN age END AS age,
    CASE WHEN trim(gender, ' ') <> '?' THEN gender END AS gender,
    CASE WHEN trim(ethnicity, ' ') <> '?' THEN ethnicity END AS ethnicity,
    CASE WHEN trim(jundice, ' ') <> '?' THEN jundice END AS jundice,
    CASE WHEN trim(austim, ' ') <> '?' THEN austim END AS austim,
    CASE WHEN trim(contry_of_res, ' ') <> '?' THEN contry_of_res END AS contry_of_res,
    CASE WHEN trim(used_app_before, ' ') <> '?' THEN used_app_before END AS used_app_before,
    CASE WHEN trim(age_desc, ' ') <> '?' THEN age_desc END AS age_desc,
    CASE WHEN trim(relation, ' ') <> '?' THEN relation END AS relation,
    CASE WHEN trim(class_asd, ' ') <> '?' THEN class_asd END AS class_asd)
FROM screening_raw
