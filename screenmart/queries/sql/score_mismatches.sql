SELECT item_sum, score FROM {{silver_clean}} WHERE score_mismatch
