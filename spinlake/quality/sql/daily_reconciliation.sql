WITH played AS (
    SELECT file_date, (SELECT count(*) FROM songs WHERE title = song) AS matches FROM plays
),
delivered AS (
    SELECT file_date, count(*) AS events, count(DISTINCT l) FILTER (page = 'NextSong') AS distinct_plays
    FROM log_data l GROUP BY ALL
)
SELECT file_date, events, count(matches) AS plays, count(matches) - distinct_plays AS repeated_plays,
       count(*) FILTER (matches = 0) AS unmatched, count(*) FILTER (matches = 1) AS matched_once,
       count(*) FILTER (matches > 1) AS matched_many, coalesce(sum(matches), 0)::BIGINT AS songplays
FROM delivered LEFT JOIN played USING (file_date)
GROUP BY file_date, events, distinct_plays
