SELECT * REPLACE (
    CASE WHEN lower(jundice) IN ('yes', 'y', '1') THEN true
         WHEN lower(jundice) IN ('no', 'n', '0') THEN false END AS jundice,
    CASE WHEN lower(austim) IN ('yes', 'y', '1') THEN true
         WHEN lower(austim) IN ('no', 'n', '0') THEN false END AS austim,
    CASE WHEN lower(used_app_before) IN ('yes', 'y', '1') THEN true
         WHEN lower(used_app_before) IN ('no', 'n', '0') THEN false END AS used_app_before,
    CASE WHEN lower(class_asd) IN ('yes', 'y', '1') THEN true
         WHEN lower(class_asd) IN ('no', 'n', '0') THEN false END AS class_asd)
FROM screening_raw
