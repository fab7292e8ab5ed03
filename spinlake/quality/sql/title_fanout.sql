SELECT *, plays * song_rows AS songplays, plays * (song_rows - 1) AS extra_rows
FROM (SELECT title, count(*) AS song_rows, count(DISTINCT song_id) AS song_ids,
             count(DISTINCT artist_id) AS artist_ids
      FROM songs GROUP BY ALL)
JOIN (SELECT song AS title, count(*) AS plays FROM plays GROUP BY ALL) USING (title)
WHERE song_rows > 1
