-- Moves between successive work types of production orders.
WITH events AS (
  SELECT _id, any_value(ofId) AS ofId, any_value(shopFloorType) AS to_type, any_value(dateStart) AS s, any_value(dateFinish) AS f
  FROM shop_floor_events GROUP BY _id
), moves AS (
  SELECT ofId, to_type, s, lag(to_type) OVER o AS from_type, lag(f) OVER o AS left_at, row_number() OVER o AS place
  FROM events WINDOW o AS (PARTITION BY ofId ORDER BY s NULLS FIRST, _id NULLS FIRST)
)
SELECT from_type, to_type, count(*) AS moves, count(DISTINCT coalesce(ofId::VARCHAR, 'none')) AS orders,
  avg((epoch_us(s) - epoch_us(left_at)) / 1e6) AS avg_wait_seconds
FROM moves WHERE place > 1 GROUP BY from_type, to_type
