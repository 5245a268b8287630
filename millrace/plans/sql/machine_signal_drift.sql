WITH @decoded_lines@, @parsed_datetime@,
daily AS (
    SELECT "machineID", CAST(wall_time AS DATE) AS date,
        avg(volt) AS avg_volt, avg(rotate) AS avg_rotate, avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
    FROM dated WHERE wall_time IS NOT NULL
    GROUP BY "machineID", CAST(wall_time AS DATE)
)
SELECT "machineID", date, avg_volt, avg_rotate, avg_pressure, avg_vibration,
    lag(date) OVER w AS previous_date,
    avg_volt - lag(avg_volt) OVER w AS volt_change,
    avg_rotate - lag(avg_rotate) OVER w AS rotate_change,
    avg_pressure - lag(avg_pressure) OVER w AS pressure_change,
    avg_vibration - lag(avg_vibration) OVER w AS vibration_change
FROM daily
WINDOW w AS (PARTITION BY "machineID" ORDER BY date)
