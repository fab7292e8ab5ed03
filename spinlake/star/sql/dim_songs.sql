SELECT * FROM songs
