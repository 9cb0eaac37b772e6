WITH forms AS (
    SELECT *,
           [age, gender, ethnicity, jundice, austim, contry_of_res, used_app_before, age_desc, relation, class_asd]
               AS written
    FROM screening_raw
),
text_columns AS (
    SELECT unnest(range(1, 11)) AS place,
           unnest(['age', 'gender', 'ethnicity', 'jundice', 'austim', 'contry_of_res', 'used_app_before',
                   'age_desc', 'relation', 'class_asd']) AS column_name
),
pairs AS (
    SELECT unnest(range(1, 11)) AS place, unnest(written) AS raw,
           unnest([age::VARCHAR, gender, ethnicity, born_with_jaundice::VARCHAR, family_history::VARCHAR, country,
                   used_app_before::VARCHAR, age_desc, respondent, is_positive::VARCHAR]) AS clean
    FROM {{cleaned_forms}}
)
SELECT column_name,
       count(pairs.place) - count(raw) AS n_null,
       count(*) FILTER (trim(raw, ' ') = '?') AS n_sentinel,
       count(*) FILTER (trim(raw, ' ') <> '?' AND clean IS NULL) AS n_invalid,
       count(*) FILTER (
           clean <> raw AND column_name IN ('gender', 'ethnicity', 'contry_of_res', 'age_desc', 'relation')
       ) AS n_rewritten,
       count(clean) - n_rewritten AS n_kept
FROM text_columns
LEFT JOIN pairs USING (place)
GROUP BY column_name
