SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM process_samples)) AS distinct_rows
FROM process_samples
