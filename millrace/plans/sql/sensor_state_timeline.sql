WITH @sensor_records@,
timed AS (SELECT * FROM readings WHERE "timestamp" IS NOT NULL AND machine IS NOT NULL),
latest AS (
    SELECT topic, "partition", "offset", "timestamp", machine,
        last_value(CASE WHEN temperature IS NOT NULL THEN {'v': temperature} END IGNORE NULLS) OVER seen AS t,
        last_value(CASE WHEN humidity IS NOT NULL THEN {'v': humidity} END IGNORE NULLS) OVER seen AS h,
        last_value(CASE WHEN pression IS NOT NULL THEN {'v': pression} END IGNORE NULLS) OVER seen AS p
    FROM timed
    WINDOW seen AS (PARTITION BY machine ORDER BY "timestamp", "partition", "offset", topic ROWS UNBOUNDED PRECEDING)
),
moments AS (
    SELECT *, row_number() OVER (PARTITION BY machine, "timestamp" ORDER BY "partition" DESC, "offset" DESC, topic DESC) AS place FROM latest
)
SELECT a.topic, a."partition", a."offset", a."timestamp", a.machine, b.t.v AS temperature, b.h.v AS humidity, b.p.v AS pression
FROM latest a JOIN moments b ON a.machine = b.machine AND a."timestamp" = b."timestamp" AND b.place = 1
