WITH steps AS (
    SELECT *, lead(start_time) OVER (
        PARTITION BY listener, sessionid
        ORDER BY start_time, iteminsession NULLS FIRST, artist NULLS FIRST, song NULLS FIRST,
                 length NULLS FIRST) AS next_time
    FROM (SELECT DISTINCT listener, sessionid, start_time, iteminsession, artist, song, length
          FROM listener_plays WHERE sessionid IS NOT NULL)
)
SELECT artist, song, count(*) AS judged,
       count(*) FILTER (date_diff('second', start_time, next_time) < length::DOUBLE / 2) AS skipped,
       skipped / judged AS skip_rate
FROM steps
WHERE next_time IS NOT NULL AND isfinite(length) AND length > 0 AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
