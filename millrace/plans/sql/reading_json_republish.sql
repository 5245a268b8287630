SELECT _id, CAST(id AS VARCHAR) AS key,
    '{' || concat_ws(',',
        CASE WHEN _id IS NOT NULL THEN '"_id":' || CAST(to_json(_id) AS VARCHAR) END,
        CASE WHEN id IS NOT NULL THEN '"id":' || CAST(to_json(id) AS VARCHAR) END,
        CASE WHEN "timestamp" IS NOT NULL THEN '"timestamp":"' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f') || '"' END,
        CASE WHEN update_time IS NOT NULL THEN '"update_time":"' || strftime(timezone('UTC', update_time), '%Y-%m-%d %H:%M:%S.%f') || '"' END,
        CASE WHEN machine IS NOT NULL THEN '"machine":' || CAST(to_json(machine) AS VARCHAR) END,
        CASE WHEN temperature IS NOT NULL THEN '"temperature":' || CAST(to_json(temperature) AS VARCHAR) END,
        CASE WHEN humidity IS NOT NULL THEN '"humidity":' || CAST(to_json(humidity) AS VARCHAR) END,
        CASE WHEN pression IS NOT NULL THEN '"pression":' || CAST(to_json(pression) AS VARCHAR) END
    ) || '}' AS value
FROM reading_documents
