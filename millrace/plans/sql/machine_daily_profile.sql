WITH @decoded_lines@, @parsed_datetime@
SELECT "machineID", CAST(wall_time AS DATE) AS date, count(*) AS readings,
    avg(volt) AS avg_volt, avg(rotate) AS avg_rotate, avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
FROM dated
WHERE wall_time IS NOT NULL
GROUP BY "machineID", CAST(wall_time AS DATE)
