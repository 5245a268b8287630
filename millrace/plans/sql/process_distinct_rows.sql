SELECT DISTINCT * FROM process_samples
