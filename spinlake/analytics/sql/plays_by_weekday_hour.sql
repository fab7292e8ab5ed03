SELECT *, songplays / sum(songplays) OVER (PARTITION BY level) AS share
FROM (SELECT (dayofweek(start_time) + 1)::INT AS weekday, hour(start_time)::INT AS hour, level,
             count(*) AS songplays, count(DISTINCT listener) AS listeners
      FROM pairs WHERE start_time IS NOT NULL GROUP BY ALL)
