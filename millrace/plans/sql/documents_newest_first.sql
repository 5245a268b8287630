SELECT * FROM reading_documents ORDER BY "timestamp" DESC NULLS LAST
