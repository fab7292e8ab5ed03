SELECT 'songs' AS table_name, * REPLACE (nullif(artist_id, '') AS artist_id) FROM json_songs
UNION ALL BY NAME
SELECT 'artists' AS table_name, * FROM json_artists
