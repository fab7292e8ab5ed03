WITH windows AS (
    SELECT time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           artist, song
    FROM plays WHERE start_time IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song))::INT AS rank,
       artist, song, count(*) AS plays
FROM windows
GROUP BY window_start, artist, song
QUALIFY rank <= 10
