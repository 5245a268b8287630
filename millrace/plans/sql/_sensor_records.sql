records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS broker_time, value
    FROM sensor_messages
),
parsed AS (
    SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
    FROM records
),
objects AS (
    SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS obj FROM parsed
),
fields AS (
    SELECT *,
        CASE WHEN obj AND json_type(jv, '$.ts') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(jv, '$.ts'),
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN timezone('UTC', TRY_CAST(replace(json_extract_string(jv, '$.ts'), 'T', ' ') AS TIMESTAMP)) END AS event_time,
        CASE WHEN obj THEN json_extract_string(jv, '$.machine_name') END AS machine,
        CASE WHEN NOT obj THEN NULL
             WHEN json_type(jv, '$.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(jv, '$.temp') AS DOUBLE)
             WHEN json_type(jv, '$.temp') = 'VARCHAR' AND json_extract_string(jv, '$.temp') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS temp_value,
        CASE WHEN NOT obj THEN NULL
             WHEN json_type(jv, '$.humd') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(jv, '$.humd') AS DOUBLE)
             WHEN json_type(jv, '$.humd') = 'VARCHAR' AND json_extract_string(jv, '$.humd') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS humd_value,
        CASE WHEN NOT obj THEN NULL
             WHEN json_type(jv, '$.pres') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(jv, '$.pres') AS DOUBLE)
             WHEN json_type(jv, '$.pres') = 'VARCHAR' AND json_extract_string(jv, '$.pres') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS pres_value,
        coalesce(obj AND json_type(jv, '$.temp') IS NOT NULL, false) AS has_temp,
        coalesce(obj AND json_type(jv, '$.humd') IS NOT NULL, false) AS has_humd,
        coalesce(obj AND json_type(jv, '$.pres') IS NOT NULL, false) AS has_pres
    FROM objects
),
readings AS (
    SELECT topic, "partition", "offset", broker_time, value, obj, event_time AS "timestamp", machine,
        CASE WHEN topic = 'topic-machine1' THEN temp_value END AS temperature,
        CASE WHEN topic = 'topic-machine2' THEN humd_value END AS humidity,
        CASE WHEN topic = 'topic-machine3' THEN pres_value END AS pression,
        has_temp, has_humd, has_pres
    FROM fields
    WHERE topic IN ('topic-machine1', 'topic-machine2', 'topic-machine3')
)
