SELECT *, a1 + a2 + a3 + a4 + a5 + a6 + a7 + a8 + a9 + a10 AS item_sum, item_sum <> score AS score_mismatch
FROM {{rename_columns}}
