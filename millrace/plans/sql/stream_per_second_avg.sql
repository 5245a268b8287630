WITH @sensor_records@
SELECT machine, to_timestamp(epoch_us("timestamp") // 1000000) AS "timestamp", avg(temperature) AS avg_temperature
FROM readings
WHERE topic = 'topic-machine1' AND "timestamp" IS NOT NULL AND machine IS NOT NULL AND temperature IS NOT NULL
GROUP BY machine, to_timestamp(epoch_us("timestamp") // 1000000)
