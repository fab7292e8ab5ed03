SELECT ts, day FROM play_calendar
