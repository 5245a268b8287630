-- Busy seconds per production line and hour: merge each line's intervals, then cut them at the hours.
WITH intervals AS (
  SELECT lineId, any_value(dateStart) AS s, any_value(dateFinish) AS f
  FROM shop_floor_events GROUP BY _id, lineId HAVING any_value(dateFinish) > any_value(dateStart)
), reached AS (
  SELECT *, max(f) OVER (PARTITION BY lineId ORDER BY s, f ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM intervals
), numbered AS (
  SELECT *, count(CASE WHEN busy_until IS NULL OR s > busy_until THEN 1 END)
    OVER (PARTITION BY lineId ORDER BY s, f ROWS UNBOUNDED PRECEDING) AS span
  FROM reached
), spans AS (
  SELECT lineId, min(s) AS s, max(f) AS f FROM numbered GROUP BY lineId, span
), hours AS (
  SELECT lineId, s, f, unnest(generate_series(date_trunc('hour', s), f, INTERVAL 1 HOUR)) AS hour FROM spans
)
SELECT lineId, hour, sum(epoch_us(least(f, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour))) / 1e6 AS busy_seconds
FROM hours WHERE f > hour GROUP BY lineId, hour
