SELECT * FROM reading_documents ORDER BY _id LIMIT 10
