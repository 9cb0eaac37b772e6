SELECT *, CAST(make_timestamp(epoch_us(taken_at)) AS DATE) AS calendar_date
FROM {{submissions_upsert}}
WHERE taken_at IS NOT NULL
