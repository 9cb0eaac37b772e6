SELECT * REPLACE (CASE WHEN lower(ethnicity) = 'others' THEN 'Others' ELSE ethnicity END AS ethnicity)
FROM screening_raw
