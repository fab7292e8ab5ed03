SELECT ts, week FROM play_calendar
