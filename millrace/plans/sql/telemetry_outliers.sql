WITH @history@,
long AS (
    UNPIVOT (SELECT event_time, "machineID", volt, rotate, pressure, vibration FROM history)
    ON volt, rotate, pressure, vibration INTO NAME signal VALUE value
),
usual AS (
    SELECT "machineID", signal, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM long WHERE NOT isnan(value) GROUP BY ALL HAVING min(value) < max(value)
)
SELECT event_time, "machineID", signal, value, mean, stddev, (value - mean) / stddev AS score
FROM long JOIN usual USING ("machineID", signal)
WHERE NOT isnan(value) AND abs(value - mean) > 3 * stddev
