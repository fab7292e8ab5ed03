SELECT (row_number() OVER (ORDER BY songplays DESC, song_id, title, artist_id NULLS LAST))::INT AS rank,
       song_id, title, artist_id, artist_name, songplays, listeners
FROM (SELECT song_id, title, artist_id, count(*) AS songplays, count(DISTINCT listener) AS listeners
      FROM pairs WHERE song_id IS NOT NULL GROUP BY ALL)
LEFT JOIN artist_names USING (artist_id)
QUALIFY rank <= 100
