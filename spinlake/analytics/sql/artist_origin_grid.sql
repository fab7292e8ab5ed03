WITH points AS (
    SELECT * FROM artists WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY latitude, longitude) = 1
)
SELECT (floor(latitude::DOUBLE / 5) * 5)::INT AS cell_latitude,
       (floor(longitude::DOUBLE / 5) * 5)::INT AS cell_longitude,
       count(*) AS artists, sum(n)::BIGINT AS songplays
FROM (SELECT artist_id, count(song) AS n FROM songs LEFT JOIN plays ON song = title
      WHERE artist_id <> '' GROUP BY ALL)
LEFT JOIN points USING (artist_id)
GROUP BY ALL
