SELECT id, "timestamp", machine, temperature, humidity, pression, 'http://plant.example/api/iot/' || id AS url
FROM (SELECT * FROM reading_documents ORDER BY _id LIMIT 10)
