WITH @shop_floor_flat@,
ranked AS (
    SELECT _id, "ofId", "dateStart", quantity,
        row_number() OVER (PARTITION BY "ofId" ORDER BY quantity, _id) AS rk
    FROM flat
)
SELECT a._id, a."ofId", a."dateStart", a.quantity,
    CASE WHEN a.rk = 1 THEN NULL ELSE coalesce(sum(CAST(b.quantity AS DOUBLE)), 0.0) END AS aged_sum
FROM ranked a
LEFT JOIN ranked b
  ON a."ofId" = b."ofId" AND b.rk <= a.rk AND epoch_us(b."dateStart") <= epoch_us(a."dateStart") - 7200000000
GROUP BY a._id, a."ofId", a."dateStart", a.quantity, a.rk
