SELECT DISTINCT start_time, hour, day, week, month, c.year, dayname(start_time) AS weekday
FROM play_calendar c SEMI JOIN songs ON song = title
WHERE start_time IS NOT NULL
