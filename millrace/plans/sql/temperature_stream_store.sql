WITH @sensor_records@
SELECT "partition", "offset", "timestamp", machine, temperature FROM readings WHERE topic = 'topic-machine1'
