SELECT year, month,
       (row_number() OVER (PARTITION BY year, month ORDER BY songplays DESC, artist_id))::INT AS rank,
       artist_id, artist_name, songplays,
       songplays / sum(songplays) OVER (PARTITION BY year, month) AS share
FROM (SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, artist_id,
             count(*) AS songplays
      FROM pairs WHERE start_time IS NOT NULL AND artist_id <> '' GROUP BY 1, 2, 3)
JOIN artist_names USING (artist_id)
QUALIFY rank <= 10
