SELECT * REPLACE (
    trim(regexp_replace(gender, '^''|''$', '', 'g'), ' ') AS gender,
    trim(regexp_replace(ethnicity, '^''|''$', '', 'g'), ' ') AS ethnicity,
    trim(regexp_replace(contry_of_res, '^''|''$', '', 'g'), ' ') AS contry_of_res,
    trim(regexp_replace(age_desc, '^''|''$', '', 'g'), ' ') AS age_desc,
    trim(regexp_replace(relation, '^''|''$', '', 'g'), ' ') AS relation)
FROM screening_raw
