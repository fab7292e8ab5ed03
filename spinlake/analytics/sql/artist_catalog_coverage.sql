SELECT artist_id, count(DISTINCT song_id) AS songs,
       count(DISTINCT song_id) FILTER (song IS NOT NULL) AS played_songs,
       played_songs / count(DISTINCT song_id) AS coverage, count(song) AS songplays
FROM songs LEFT JOIN plays ON song = title
WHERE song_id IS NOT NULL AND artist_id <> ''
GROUP BY artist_id
