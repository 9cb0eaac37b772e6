SELECT * REPLACE (
    CASE WHEN regexp_full_match(age, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(age AS DOUBLE) END AS age)
FROM submissions
