-- More catalogue records can only add rows.
WITH grown AS (SELECT * FROM song_data UNION ALL BY NAME SELECT * FROM song_updates),
grown_songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM grown),
grown_artists AS (SELECT DISTINCT COLUMNS('^artist_') FROM grown),
seconds AS (SELECT DISTINCT start_time FROM plays),
sizes(table_name, old_rows, new_rows) AS (
    SELECT 'songs', (SELECT count(*) FROM songs), (SELECT count(*) FROM grown_songs)
    UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), (SELECT count(*) FROM grown_artists)
    UNION ALL SELECT 'users', count(*), count(*) FROM users
    UNION ALL SELECT 'time', count(*), count(*) FROM seconds
    UNION ALL SELECT 'songplays', (SELECT count(*) FROM facts),
                     (SELECT count(*) FROM plays JOIN grown_songs ON song = title)
)
SELECT table_name, old_rows AS kept, 0::BIGINT AS removed, new_rows - old_rows AS added FROM sizes
