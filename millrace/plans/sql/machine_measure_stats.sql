WITH @sensor_records@
SELECT machine, count(*) AS readings,
    avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(humidity) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity,
    avg(pression) AS avg_pression, min(pression) AS min_pression, max(pression) AS max_pression
FROM readings GROUP BY machine
