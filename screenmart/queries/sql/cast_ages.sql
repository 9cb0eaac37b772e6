SELECT * REPLACE (CAST(age AS INT) AS age) FROM {{nullify_sentinels}}
