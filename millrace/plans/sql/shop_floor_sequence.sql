WITH @shop_floor_flat@
SELECT _id, "ofId", "lineId", "lineLabel", "shopFloorType", "dateStart", "dateFinish", quantity, type, "prodStatus",
    lag(type) OVER w AS "previousType",
    lag("dateStart") OVER w AS "previousDate",
    epoch_us("dateFinish") // 1000000 - epoch_us(lag("dateStart") OVER w) // 1000000 AS gap_seconds
FROM flat
WINDOW w AS (PARTITION BY "ofId" ORDER BY quantity, _id)
