WITH steps AS (
    SELECT DISTINCT listener, sessionid, start_time, iteminsession, page, artist, song
    FROM log_events
    WHERE listener IS NOT NULL AND sessionid IS NOT NULL AND start_time IS NOT NULL
      AND page IN ('NextSong', 'Like', 'Dislike')
),
tied AS (
    SELECT page, last_value(CASE WHEN page = 'NextSong' THEN [artist, song] END IGNORE NULLS) OVER (
        PARTITION BY listener, sessionid
        ORDER BY start_time, iteminsession NULLS FIRST, page <> 'NextSong', artist NULLS FIRST,
                 song NULLS FIRST
    ) AS track
    FROM steps
)
SELECT track[1] AS artist, track[2] AS song, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes,
       likes / nullif(likes + dislikes, 0) AS approval
FROM tied WHERE track[1] IS NOT NULL AND track[2] IS NOT NULL
GROUP BY 1, 2
