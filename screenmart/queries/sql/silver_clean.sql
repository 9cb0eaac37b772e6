SELECT DISTINCT * FROM {{cleaned_screenings}}
