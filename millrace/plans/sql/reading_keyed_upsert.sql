WITH @sensor_records@,
ranked AS (
    SELECT machine, "timestamp", topic, temperature, humidity, pression,
        row_number() OVER (PARTITION BY machine, "timestamp" ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM readings WHERE machine IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT machine, "timestamp", topic, temperature, humidity, pression FROM ranked WHERE rn = 1
