WITH records AS (SELECT DISTINCT * FROM song_data),
names AS (
    SELECT artist_id, artist_name AS name FROM records WHERE artist_name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location FROM records WHERE artist_location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
points AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude FROM records
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, variants
FROM (SELECT artist_id, count(*) AS variants FROM artists WHERE artist_id <> '' GROUP BY ALL)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN points USING (artist_id)
