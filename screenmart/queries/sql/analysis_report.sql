-- Halves go up by integer division, without the errors of floating point.
WITH groups AS (
    SELECT score, is_positive, unnest([
        {question: 'age_gender', group_1: age_band, group_2: gender},
        {question: 'family_history', group_1: CAST(family_history AS VARCHAR), group_2: NULL},
        {question: 'born_with_jaundice', group_1: CAST(born_with_jaundice AS VARCHAR), group_2: NULL},
        {question: 'respondent', group_1: respondent, group_2: NULL},
        {question: 'country', group_1: country, group_2: NULL},
        {question: 'used_app_before', group_1: CAST(used_app_before AS VARCHAR), group_2: NULL},
        {question: 'age_band', group_1: age_band, group_2: NULL}], recursive := true)
    FROM {{banded_screenings}}
)
SELECT question, group_1, group_2, count(*) AS total, count(*) FILTER (is_positive) AS positives,
       ((2000 * positives + total) // (2 * total)) / 10 AS pct_positive,
       ((200 * sum(score) + sign(sum(score)) * count(score)) // (2 * count(score))) / 100 AS avg_score
FROM groups
GROUP BY question, group_1, group_2
QUALIFY question <> 'country'
     OR row_number() OVER (PARTITION BY question ORDER BY total DESC, group_1 NULLS FIRST) <= 15
