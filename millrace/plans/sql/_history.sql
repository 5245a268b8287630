@decoded_lines@, @parsed_datetime@,
misfits AS (
    @line_misfits@
),
history AS (
    SELECT timezone('UTC', wall_time) AS event_time, trim("machineID", ' ') AS "machineID", volt, rotate, pressure, vibration,
        CAST(wall_time AS DATE) AS date, min(landed_at) AS landed_at
    FROM dated JOIN telemetry_lines USING (file_name, line_no)
    WHERE wall_time IS NOT NULL AND trim("machineID", ' ') <> ''
        AND NOT EXISTS (SELECT 1 FROM misfits m WHERE m.file_name = dated.file_name AND m.line_no = dated.line_no)
    GROUP BY ALL
)
