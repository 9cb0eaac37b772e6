SELECT column_name, n_missing, 100 * n_missing / nullif(n_rows, 0) AS pct_missing
FROM (
    UNPIVOT (
        SELECT count(*) AS n_rows, count(*) - count(COLUMNS(['age', 'gender', 'ethnicity', 'respondent']))
        FROM {{silver_clean}}
    ) ON age, gender, ethnicity, respondent INTO NAME column_name VALUE n_missing
)
