FROM {{silver_clean}} WHERE COLUMNS('^a[0-9]+$') IN (0, 1)
