WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM sensor_messages
),
spans AS (
    SELECT topic, count(*) AS messages, coalesce(sum(octet_length(value)), 0) AS bytes,
        (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS seconds
    FROM records GROUP BY topic
)
SELECT topic, messages, CAST(bytes AS BIGINT) AS bytes, seconds,
    CASE WHEN seconds = 0 THEN NULL ELSE messages / seconds END AS msgs_per_sec,
    CASE WHEN seconds = 0 THEN NULL ELSE bytes / seconds / 1048576 END AS mb_per_sec
FROM spans
