WITH once AS (SELECT DISTINCT * FROM shop_floor_events)
SELECT "ofId", count(*) AS events,
    CAST(coalesce(sum(data.quantity), 0) AS BIGINT) AS quantity,
    CAST(coalesce(sum(data.quantity) FILTER (WHERE lower(trim(data.type)) = 'good'), 0) AS BIGINT) AS good_quantity,
    CAST(coalesce(sum(data.quantity) FILTER (WHERE lower(trim(data.type)) = 'scrap'), 0) AS BIGINT) AS scrap_quantity,
    CAST(coalesce(sum(data.quantity) FILTER (WHERE lower(trim(data.type)) = 'rework'), 0) AS BIGINT) AS rework_quantity,
    min("dateStart") AS first_start, max("dateFinish") AS last_finish
FROM once GROUP BY "ofId"
