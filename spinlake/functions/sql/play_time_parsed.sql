SELECT ts, start_time FROM plays
