SELECT CAST(cutoff AS INT) AS cutoff,
       count(*) FILTER (score >= cutoff AND confirmed) AS true_positives,
       count(*) FILTER (score >= cutoff AND NOT confirmed) AS false_positives,
       count(*) FILTER (score < cutoff AND confirmed) AS false_negatives,
       count(*) FILTER (score < cutoff AND NOT confirmed) AS true_negatives,
       true_positives / nullif(true_positives + false_negatives, 0) AS sensitivity,
       true_negatives / nullif(true_negatives + false_positives, 0) AS specificity,
       true_positives / nullif(true_positives + false_positives, 0) AS predictive_value
FROM range(11) cutoffs(cutoff)
LEFT JOIN {{assessment_links}} ON score BETWEEN 0 AND 10
GROUP BY cutoffs.cutoff
