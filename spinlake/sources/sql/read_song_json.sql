SELECT * FROM song_records
