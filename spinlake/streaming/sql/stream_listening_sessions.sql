WITH pauses AS (
    SELECT listener, start_time, level,
           date_diff('second', lag(start_time) OVER (PARTITION BY listener ORDER BY start_time),
                     start_time) AS pause
    FROM listener_plays
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY listener ORDER BY start_time) AS sitting
    FROM pauses
)
SELECT listener AS user_id, min(start_time) AS started, max(start_time) AS ended, count(*) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays
FROM numbered
GROUP BY listener, sitting
