SELECT ts, weekday FROM play_calendar
