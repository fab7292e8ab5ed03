-- Without error, whose text names the lake's folder.
SELECT 'songs' AS table_name, true AS readable, count(*) AS row_count FROM songs
UNION ALL SELECT 'artists', true, count(*) FROM artists
UNION ALL SELECT 'users', true, count(*) FROM users
UNION ALL SELECT 'time', false, NULL
UNION ALL SELECT 'songplays', true, count(*) FROM facts
