SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", count(*) AS deliveries
FROM sensor_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
