WITH listed AS (
    SELECT CASE WHEN year > 0 THEN year - year % 10 END AS decade, count(*) AS songs
    FROM songs GROUP BY ALL
),
played AS (
    SELECT CASE WHEN year > 0 THEN year - year % 10 END AS decade, count(*) AS n,
           count(DISTINCT listener) AS listeners
    FROM pairs GROUP BY ALL
)
SELECT l.decade, songs, coalesce(n, 0) AS songplays, coalesce(listeners, 0) AS listeners,
       songs / sum(songs) OVER () AS catalog_share, coalesce(n, 0) / sum(n) OVER () AS play_share
FROM listed l LEFT JOIN played p ON l.decade IS NOT DISTINCT FROM p.decade
