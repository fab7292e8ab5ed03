SELECT DISTINCT * EXCLUDE (ts, song) FROM play_calendar
