WITH @decoded_lines@, @parsed_datetime@
SELECT file_name, line_no, datetime, "machineID", volt, rotate, pressure, vibration, CAST(wall_time AS DATE) AS date
FROM dated
