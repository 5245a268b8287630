WITH m AS (
    SELECT _id, 'topic-machine1' AS topic, "timestamp", machine, 'temp' AS field, temperature AS v FROM reading_documents WHERE temperature IS NOT NULL
    UNION ALL
    SELECT _id, 'topic-machine2', "timestamp", machine, 'humd', humidity FROM reading_documents WHERE humidity IS NOT NULL
    UNION ALL
    SELECT _id, 'topic-machine3', "timestamp", machine, 'pres', pression FROM reading_documents WHERE pression IS NOT NULL
)
SELECT _id, topic,
    '{"ts":"' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f') || '","machine_name":'
        || coalesce(to_json(machine)::VARCHAR, 'null') || ',"' || field || '":' || CAST(to_json(v) AS VARCHAR) || '}' AS value
FROM m
