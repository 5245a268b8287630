WITH once AS (SELECT DISTINCT * FROM shop_floor_events)
SELECT "lineId", CAST(timezone('UTC', "dateStart") AS DATE) AS date, count(*) AS events,
    CAST(coalesce(sum(data.quantity), 0) AS BIGINT) AS quantity
FROM once GROUP BY "lineId", CAST(timezone('UTC', "dateStart") AS DATE)
