WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_data WHERE artist_id <> ''
),
reachable (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r JOIN named a ON a.artist_id = r.other_id JOIN named b ON b.name = a.name
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
