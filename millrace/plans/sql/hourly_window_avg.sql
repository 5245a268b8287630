WITH @sensor_records@,
w AS (
    SELECT machine, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS ws, temperature
    FROM readings
    WHERE topic = 'topic-machine1' AND "timestamp" IS NOT NULL AND machine IS NOT NULL AND temperature IS NOT NULL
)
SELECT machine, ws AS "timestamp", ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, avg(temperature) AS avg_temperature
FROM w GROUP BY machine, ws
