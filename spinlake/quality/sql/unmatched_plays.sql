SELECT *, EXISTS (SELECT 1 FROM song_data WHERE artist_name = artist) AS artist_known
FROM (SELECT artist, song, count(*) AS plays, count(DISTINCT listener) AS listeners
      FROM unmatched GROUP BY ALL)
