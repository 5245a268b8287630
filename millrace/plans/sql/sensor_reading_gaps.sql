WITH @sensor_records@,
ordered_readings AS (
    SELECT machine, topic, "timestamp",
        lag("timestamp") OVER (PARTITION BY machine, topic ORDER BY "timestamp", "partition", "offset") AS gap_start
    FROM readings WHERE machine IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT machine, topic, gap_start, "timestamp" AS gap_end,
    (epoch_us("timestamp") - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM ordered_readings
WHERE (epoch_us("timestamp") - epoch_us(gap_start)) / 1000000.0 > 3600
