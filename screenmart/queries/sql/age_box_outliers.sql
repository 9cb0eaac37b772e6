WITH fences AS {{age_box_stats}}
FROM {{silver_clean}}
WHERE age < (SELECT lower_fence FROM fences) OR age > (SELECT upper_fence FROM fences)
