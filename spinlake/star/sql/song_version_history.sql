WITH winners AS (
    SELECT song_id, title, artist_id, year, duration, delivered_at AS valid_from
    FROM (SELECT * FROM song_updates UNION ALL BY NAME SELECT * FROM song_data)
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, delivered_at
        ORDER BY title DESC NULLS LAST, artist_id DESC NULLS LAST, year DESC NULLS LAST,
                 duration DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM winners
    QUALIFY (title, artist_id, year, duration) IS DISTINCT FROM
        lag((title, artist_id, year, duration)) OVER (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
)
SELECT song_id, (row_number() OVER in_order)::INT AS version, title, artist_id, year, duration,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
