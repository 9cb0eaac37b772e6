SELECT DISTINCT ethnicity, country FROM {{silver_clean}}
