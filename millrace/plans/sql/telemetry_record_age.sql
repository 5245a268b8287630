WITH @decoded_lines@,
aged AS (SELECT file_name, line_no, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS t FROM decoded)
SELECT file_name, line_no, timezone('UTC', t) AS event_time,
    CAST(date_diff('day', CAST(t AS DATE), DATE '2024-06-15') AS INTEGER) AS age_days,
    round((2024 - year(t)) * 12 + (6 - month(t))
          + CASE WHEN day(t) = 15 THEN 0
                 ELSE ((15 - day(t)) * 86400 - (hour(t) * 3600 + minute(t) * 60 + second(t))) / (31 * 86400.0) END, 8) AS age_months
FROM aged
