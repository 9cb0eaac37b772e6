FROM {{banded_screenings}} WHERE age IS NOT NULL
