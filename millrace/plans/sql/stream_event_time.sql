WITH @sensor_records@
SELECT "partition", "offset", machine, to_timestamp(epoch_us("timestamp") // 1000000) AS timestamp_update, temperature
FROM readings WHERE topic = 'topic-machine1'
