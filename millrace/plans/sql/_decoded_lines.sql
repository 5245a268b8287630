split_lines AS (
    SELECT file_name, line_no, string_split(line, ',') AS p
    FROM telemetry_lines
    WHERE NOT regexp_full_match(line, '\s*')
),
decoded AS (
    SELECT file_name, line_no,
        NULLIF(p[1], '') AS datetime,
        NULLIF(p[2], '') AS "machineID",
        CASE WHEN regexp_full_match(p[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(p[3]) AS DOUBLE)
             WHEN regexp_full_match(p[3], ' *NaN *') THEN CAST('NaN' AS DOUBLE) END AS volt,
        CASE WHEN regexp_full_match(p[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(p[4]) AS DOUBLE)
             WHEN regexp_full_match(p[4], ' *NaN *') THEN CAST('NaN' AS DOUBLE) END AS rotate,
        CASE WHEN regexp_full_match(p[5], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(p[5]) AS DOUBLE)
             WHEN regexp_full_match(p[5], ' *NaN *') THEN CAST('NaN' AS DOUBLE) END AS pressure,
        CASE WHEN regexp_full_match(p[6], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(p[6]) AS DOUBLE)
             WHEN regexp_full_match(p[6], ' *NaN *') THEN CAST('NaN' AS DOUBLE) END AS vibration
    FROM split_lines
)
