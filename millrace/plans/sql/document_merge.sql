WITH folded AS (
    SELECT _id,
        arg_max(update_time, seq) AS update_time,
        arg_max(machine, seq) FILTER (WHERE machine IS NOT NULL) AS machine,
        arg_max(temperature, seq) FILTER (WHERE temperature IS NOT NULL) AS temperature,
        arg_max(humidity, seq) FILTER (WHERE humidity IS NOT NULL) AS humidity,
        arg_max(pression, seq) FILTER (WHERE pression IS NOT NULL) AS pression
    FROM document_updates GROUP BY _id
)
SELECT coalesce(d._id, u._id) AS _id, d.id, d."timestamp",
    coalesce(u.update_time, d.update_time) AS update_time,
    coalesce(u.machine, d.machine) AS machine,
    coalesce(u.temperature, d.temperature) AS temperature,
    coalesce(u.humidity, d.humidity) AS humidity,
    coalesce(u.pression, d.pression) AS pression
FROM reading_documents d FULL OUTER JOIN folded u ON d._id = u._id
