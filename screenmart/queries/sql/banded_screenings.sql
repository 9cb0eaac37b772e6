WITH people AS {{silver_clean}}
FROM {{banded_people}}
