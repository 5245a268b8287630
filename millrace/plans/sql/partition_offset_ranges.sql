SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset, max("offset") AS max_offset,
    max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, count(*) AS deliveries
FROM sensor_messages GROUP BY topic, "partition"
