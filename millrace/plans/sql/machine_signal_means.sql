WITH @decoded_lines@
SELECT "machineID", avg(volt) AS avg_volt, avg(rotate) AS avg_rotate,
       avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
FROM decoded
GROUP BY "machineID"
