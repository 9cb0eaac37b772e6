SELECT * REPLACE (CASE WHEN age BETWEEN 15 AND 100 THEN age END AS age) FROM {{try_cast_ages}}
