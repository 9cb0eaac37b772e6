WITH dated AS {{dated_submissions}},
days AS (
    SELECT CAST(unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)) AS DATE)
               AS calendar_date
    FROM dated
)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INT) AS date_id, calendar_date,
       CAST(year(calendar_date) AS INT) AS year_no, CAST(quarter(calendar_date) AS INT) AS quarter_no,
       CAST(month(calendar_date) AS INT) AS month_no, CAST(isodow(calendar_date) AS INT) AS weekday_no,
       count(submission_id) AS total, count(*) FILTER (is_positive) AS positives
FROM days
LEFT JOIN dated USING (calendar_date)
GROUP BY calendar_date
