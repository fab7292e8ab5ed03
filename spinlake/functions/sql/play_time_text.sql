SELECT ts, start_time::VARCHAR AS time_text FROM plays
