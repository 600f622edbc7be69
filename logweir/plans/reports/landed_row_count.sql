SELECT count(*) AS row_count FROM log_records
