SELECT * EXCLUDE (ts, song) FROM play_calendar
