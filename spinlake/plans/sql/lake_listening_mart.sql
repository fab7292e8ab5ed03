WITH counts AS (
    SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, song_id,
           nullif(artist_id, '') AS artist_id, count(*) AS songplays,
           count(*) FILTER (level = 'paid') AS paid_songplays, count(DISTINCT listener) AS listeners,
           count(DISTINCT listener) FILTER (listener IN (SELECT listener FROM plays WHERE gender = 'F'))
               AS female_listeners,
           count(DISTINCT listener) FILTER (listener IN (SELECT listener FROM plays WHERE gender = 'M'))
               AS male_listeners
    FROM pairs GROUP BY 1, 2, 3, 4
)
SELECT year, month, song_id, artist_id, title, artist_name, songplays, paid_songplays, listeners,
       female_listeners, male_listeners
FROM counts
LEFT JOIN (SELECT song_id, min(title) AS title FROM song_data GROUP BY ALL) USING (song_id)
LEFT JOIN artist_names USING (artist_id)
