SELECT *, CASE WHEN days_late IS NOT NULL
               THEN sum(events) OVER (ORDER BY days_late NULLS LAST)
                    / (SELECT count(start_time) FROM log_events) END AS arrived_share
FROM (SELECT (file_date - start_time::DATE)::INT AS days_late, count(*) AS events,
             count(*) FILTER (page = 'NextSong') AS plays
      FROM log_events GROUP BY ALL)
