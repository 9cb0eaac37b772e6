-- The cleaning rules, applied to the relation "forms". Columns that aren't part of the form pass through.
WITH unmarked AS (
    SELECT * REPLACE (
        CASE WHEN trim(gender, ' ') <> '?' THEN gender END AS gender,
        CASE WHEN trim(ethnicity, ' ') <> '?' THEN ethnicity END AS ethnicity,
        CASE WHEN trim(contry_of_res, ' ') <> '?' THEN contry_of_res END AS contry_of_res,
        CASE WHEN trim(age_desc, ' ') <> '?' THEN age_desc END AS age_desc,
        CASE WHEN trim(relation, ' ') <> '?' THEN relation END AS relation)
    FROM forms
),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN try_cast(age AS INT) END AS age,
        lower(trim(regexp_replace(gender, '^''|''$', '', 'g'), ' ')) AS gender,
        trim(regexp_replace(ethnicity, '^''|''$', '', 'g'), ' ') AS ethnicity,
        trim(regexp_replace(contry_of_res, '^''|''$', '', 'g'), ' ') AS contry_of_res,
        trim(regexp_replace(age_desc, '^''|''$', '', 'g'), ' ') AS age_desc,
        trim(regexp_replace(relation, '^''|''$', '', 'g'), ' ') AS relation,
        CASE WHEN lower(jundice) IN ('yes', 'y', '1') THEN true
             WHEN lower(jundice) IN ('no', 'n', '0') THEN false END AS jundice,
        CASE WHEN lower(austim) IN ('yes', 'y', '1') THEN true
             WHEN lower(austim) IN ('no', 'n', '0') THEN false END AS austim,
        CASE WHEN lower(used_app_before) IN ('yes', 'y', '1') THEN true
             WHEN lower(used_app_before) IN ('no', 'n', '0') THEN false END AS used_app_before,
        CASE WHEN lower(class_asd) IN ('yes', 'y', '1') THEN true
             WHEN lower(class_asd) IN ('no', 'n', '0') THEN false END AS class_asd)
    FROM unmarked
),
renamed AS (
    SELECT * RENAME (
        a1_score AS a1, a2_score AS a2, a3_score AS a3, a4_score AS a4, a5_score AS a5,
        a6_score AS a6, a7_score AS a7, a8_score AS a8, a9_score AS a9, a10_score AS a10,
        jundice AS born_with_jaundice, austim AS family_history, contry_of_res AS country,
        result AS score, relation AS respondent, class_asd AS is_positive)
    FROM typed
)
SELECT * EXCLUDE (wide_sum) REPLACE (
           CASE WHEN age BETWEEN 15 AND 100 THEN age END AS age,
           CASE WHEN lower(ethnicity) = 'others' THEN 'Others' ELSE ethnicity END AS ethnicity),
       try_cast(wide_sum AS INT) AS item_sum,
       wide_sum <> score AS score_mismatch
FROM (SELECT *, CAST(a1 AS BIGINT) + a2 + a3 + a4 + a5 + a6 + a7 + a8 + a9 + a10 AS wide_sum FROM renamed)
