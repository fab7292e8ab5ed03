SELECT * REPLACE (nullif(artist_id, '') AS artist_id) FROM songs
