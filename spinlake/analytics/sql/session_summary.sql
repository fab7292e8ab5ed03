SELECT listener AS user_id, sessionid AS session_id, min(start_time) AS started,
       max(start_time) AS ended, date_diff('second', started, ended) AS seconds, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       first(page ORDER BY start_time, iteminsession NULLS FIRST, page) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY start_time, iteminsession NULLS FIRST, page) FILTER (page IS NOT NULL) AS exit_page
FROM log_events
WHERE listener IS NOT NULL AND sessionid IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2
