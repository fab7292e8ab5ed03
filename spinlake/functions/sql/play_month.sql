SELECT ts, month FROM play_calendar
