SELECT * REPLACE (lower(gender) AS gender) FROM screening_raw
