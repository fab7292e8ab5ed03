WITH chart AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song))::INT AS rank,
           artist, song, plays
    FROM (SELECT date_trunc('week', start_time)::DATE AS week_start, artist, song, count(*) AS plays
          FROM plays WHERE start_time IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
          GROUP BY ALL)
    QUALIFY rank <= 40
)
SELECT *,
       (SELECT e.rank FROM chart e
        WHERE e.artist = c.artist AND e.song = c.song AND e.week_start = c.week_start - 7) AS previous_rank,
       (SELECT count(*)::INT FROM chart e
        WHERE e.artist = c.artist AND e.song = c.song AND e.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
