WITH accepted AS (
    SELECT file_name, line_no,
           [nullif(fields[list_position(safe_names, name)], '')
            FOR name IN ['a1_score', 'a2_score', 'a3_score', 'a4_score', 'a5_score', 'a6_score', 'a7_score',
                         'a8_score', 'a9_score', 'a10_score', 'age', 'gender', 'ethnicity', 'jundice', 'austim',
                         'contry_of_res', 'used_app_before', 'result', 'age_desc', 'relation', 'class_asd']] AS text,
           [try_cast(field AS INT) FOR field IN text] AS n
    FROM {{upload_lines}}
    ANTI JOIN {{clinic_rejects}} USING (file_name, line_no)
    WHERE NOT is_header
)
SELECT file_name, line_no,
       n[1] AS a1_score, n[2] AS a2_score, n[3] AS a3_score, n[4] AS a4_score, n[5] AS a5_score,
       n[6] AS a6_score, n[7] AS a7_score, n[8] AS a8_score, n[9] AS a9_score, n[10] AS a10_score,
       text[11] AS age, text[12] AS gender, text[13] AS ethnicity, text[14] AS jundice, text[15] AS austim,
       text[16] AS contry_of_res, text[17] AS used_app_before, n[18] AS result, text[19] AS age_desc,
       text[20] AS relation, text[21] AS class_asd
FROM accepted
