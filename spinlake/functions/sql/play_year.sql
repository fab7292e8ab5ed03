SELECT ts, year FROM play_calendar
