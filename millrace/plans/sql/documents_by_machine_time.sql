SELECT * FROM reading_documents ORDER BY machine ASC NULLS FIRST, "timestamp" ASC NULLS FIRST
