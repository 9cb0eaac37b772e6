-- The relation "people" with each row's age band.
SELECT *,
       CASE WHEN age IS NULL THEN 'Não informado' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_band
FROM people
