SELECT *,
    CASE WHEN "T_data_1_1" IS NULL THEN NULL WHEN isnan("T_data_1_1") THEN false
         ELSE "T_data_1_1" BETWEEN 220 AND 282 END AS in_range,
    CASE WHEN isnan("T_data_1_1") OR "T_data_1_1" > 250 THEN 1 ELSE 0 END AS above_250
FROM process_samples
WHERE "T_data_1_1" IS NULL OR isnan("T_data_1_1") OR "T_data_1_1" >= 0
