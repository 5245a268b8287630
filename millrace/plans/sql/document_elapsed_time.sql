SELECT _id, "timestamp",
    1711929600 - epoch_us("timestamp") // 1000000 AS elapsed_seconds,
    (1711929600 - epoch_us("timestamp") // 1000000) / 60.0 AS elapsed_minutes,
    round((1711929600 - epoch_us("timestamp") // 1000000) / 60.0) AS elapsed_minutes_rounded
FROM reading_documents
