WITH steps AS (
    SELECT song, lead(song) OVER (PARTITION BY listener, sessionid
                                  ORDER BY start_time, iteminsession NULLS FIRST, song) AS next_song
    FROM (SELECT DISTINCT listener, sessionid, start_time, iteminsession, song
          FROM listener_plays WHERE sessionid IS NOT NULL AND song IS NOT NULL)
)
SELECT song, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM steps WHERE next_song IS NOT NULL
GROUP BY song, next_song
