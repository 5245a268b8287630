WITH parts AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS p FROM telemetry_lines
),
checked AS (
    SELECT file_name, line_no, line,
        CASE
            WHEN regexp_full_match(line, '\s*') THEN 'blank'
            WHEN line = 'datetime,machineID,volt,rotate,pressure,vibration' THEN 'header'
            WHEN len(p) < 6 THEN 'short'
            WHEN len(p) > 6 THEN 'long'
            WHEN len(list_filter(p[3:6], lambda f: f <> ''
                     AND NOT regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND NOT regexp_full_match(f, ' *NaN *'))) > 0 THEN 'bad_number'
            WHEN p[1] = '' OR p[2] = '' THEN 'no_key'
        END AS reason
    FROM parts
)
SELECT * FROM checked WHERE reason IS NOT NULL
