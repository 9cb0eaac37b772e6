WITH pairs AS (
    SELECT score, is_positive, lag(score) OVER history AS earlier, lag(is_positive) OVER history AS was_positive,
           (epoch_us(taken_at) - lag(epoch_us(taken_at)) OVER history) // 3600000000 AS hours
    FROM {{dated_submissions}}
    WHERE person_id IS NOT NULL AND score IS NOT NULL AND is_positive IS NOT NULL
    WINDOW history AS (PARTITION BY person_id ORDER BY taken_at, submission_id)
)
SELECT CASE WHEN hours < 24 THEN 'under_1_day' WHEN hours < 720 THEN 'under_30_days' ELSE 'longer' END AS gap_band,
       count(*) AS n_pairs,
       count(*) FILTER (is_positive AND NOT was_positive) AS became_positive,
       count(*) FILTER (was_positive AND NOT is_positive) AS became_negative,
       avg(score - earlier) AS mean_score_change,
       CASE WHEN min(score) < max(score) AND min(earlier) < max(earlier) THEN corr(earlier, score) END
           AS score_correlation
FROM pairs
WHERE hours IS NOT NULL
GROUP BY gap_band
