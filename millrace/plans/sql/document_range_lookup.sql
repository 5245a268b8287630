SELECT id, "timestamp", machine, temperature, humidity, pression, 'http://plant.example/api/iot/' || id AS url
FROM (
    SELECT * FROM reading_documents
    WHERE "timestamp" > TIMESTAMPTZ '2024-03-10 12:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-10 18:00:00+00'
    ORDER BY "timestamp", _id LIMIT 10
)
