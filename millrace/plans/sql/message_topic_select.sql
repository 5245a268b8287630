SELECT DISTINCT topic, "partition", "offset", "timestamp", "timestampType", key, value
FROM sensor_messages
WHERE topic IN ('topic-machine1', 'topic-machine2')
