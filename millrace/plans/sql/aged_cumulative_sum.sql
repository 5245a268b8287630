WITH @shop_floor_flat@
SELECT _id, "ofId", "dateStart", quantity,
    CASE WHEN row_number() OVER (PARTITION BY "ofId" ORDER BY "dateStart", _id) = 1 THEN NULL
         ELSE coalesce(sum(CAST(quantity AS DOUBLE)) OVER (
                  PARTITION BY "ofId" ORDER BY epoch_us("dateStart")
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 7200000000 PRECEDING), 0.0) END AS aged_sum
FROM flat
