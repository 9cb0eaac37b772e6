SELECT * RENAME (
    a1_score AS a1, a2_score AS a2, a3_score AS a3, a4_score AS a4, a5_score AS a5,
    a6_score AS a6, a7_score AS a7, a8_score AS a8, a9_score AS a9, a10_score AS a10,
    jundice AS born_with_jaundice, austim AS family_history, contry_of_res AS country,
    result AS score, relation AS respondent, class_asd AS is_positive)
FROM screening_raw
