SELECT CAST(row_number() OVER (ORDER BY age NULLS FIRST, gender NULLS FIRST) AS INT) AS demographics_id, *
FROM (SELECT DISTINCT age, gender, age_band FROM {{banded_screenings}})
