SELECT * FROM log_records
