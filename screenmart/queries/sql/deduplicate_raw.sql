SELECT DISTINCT * FROM screening_raw
