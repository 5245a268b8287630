flat AS (
    SELECT _id, "ofId", "lineId", "lineLabel", "shopFloorType", "dateStart", "dateFinish",
        coalesce(data.quantity, 1) AS quantity, data.type AS type, "prodStatus"
    FROM shop_floor_events
)
