SELECT start_time::DATE AS event_date, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays
FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM log_events)
GROUP BY ALL
