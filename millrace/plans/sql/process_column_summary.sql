WITH kept AS (
    SELECT * FROM process_samples WHERE "T_data_1_1" IS NULL OR isnan("T_data_1_1") OR "T_data_1_1" >= 0
)
    SELECT 'T_data_1_1' AS "column", count("T_data_1_1") AS count, avg("T_data_1_1") AS mean, stddev_samp("T_data_1_1") AS stddev,
        CAST(min("T_data_1_1") AS DOUBLE) AS min, CAST(max("T_data_1_1") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'T_data_1_2' AS "column", count("T_data_1_2") AS count, avg("T_data_1_2") AS mean, stddev_samp("T_data_1_2") AS stddev,
        CAST(min("T_data_1_2") AS DOUBLE) AS min, CAST(max("T_data_1_2") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'T_data_1_3' AS "column", count("T_data_1_3") AS count, avg("T_data_1_3") AS mean, stddev_samp("T_data_1_3") AS stddev,
        CAST(min("T_data_1_3") AS DOUBLE) AS min, CAST(max("T_data_1_3") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'T_data_2_1' AS "column", count("T_data_2_1") AS count, avg("T_data_2_1") AS mean, stddev_samp("T_data_2_1") AS stddev,
        CAST(min("T_data_2_1") AS DOUBLE) AS min, CAST(max("T_data_2_1") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'T_data_2_2' AS "column", count("T_data_2_2") AS count, avg("T_data_2_2") AS mean, stddev_samp("T_data_2_2") AS stddev,
        CAST(min("T_data_2_2") AS DOUBLE) AS min, CAST(max("T_data_2_2") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'T_data_3_1' AS "column", count("T_data_3_1") AS count, avg("T_data_3_1") AS mean, stddev_samp("T_data_3_1") AS stddev,
        CAST(min("T_data_3_1") AS DOUBLE) AS min, CAST(max("T_data_3_1") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'H_data' AS "column", count("H_data") AS count, avg("H_data") AS mean, stddev_samp("H_data") AS stddev,
        CAST(min("H_data") AS DOUBLE) AS min, CAST(max("H_data") AS DOUBLE) AS max FROM kept
UNION ALL
    SELECT 'AH_data' AS "column", count("AH_data") AS count, avg("AH_data") AS mean, stddev_samp("AH_data") AS stddev,
        CAST(min("AH_data") AS DOUBLE) AS min, CAST(max("AH_data") AS DOUBLE) AS max FROM kept
