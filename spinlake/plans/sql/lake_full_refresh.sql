SELECT *, NULL::VARCHAR AS error FROM (
    SELECT 'songs' AS table_name, count(*) AS row_count FROM json_songs
    UNION ALL SELECT 'artists', count(*) FROM json_artists
    UNION ALL SELECT 'users', count(*)
              FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM json_plays)
    UNION ALL SELECT 'time', count(*) FROM (SELECT DISTINCT start_time FROM json_plays)
    UNION ALL SELECT 'songplays', count(*) FROM json_plays JOIN json_songs ON song = title
)
