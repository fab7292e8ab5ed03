SELECT ts, hour FROM play_calendar
