WITH @sensor_records@
SELECT "partition", "offset", "timestamp", machine, humidity,
    CASE WHEN humidity IS NULL THEN NULL
         WHEN isnan(humidity) THEN 100.0
         WHEN humidity < 0 THEN 0.0
         WHEN humidity > 100 THEN 100.0
         ELSE humidity END AS humidity_clamped
FROM readings WHERE topic = 'topic-machine2'
