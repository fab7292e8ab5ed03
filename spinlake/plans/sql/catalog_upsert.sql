WITH records AS (
    SELECT song_id, title, artist_id, year, duration,
           make_timestamp(epoch_us(delivered_at)) AS delivered_at
    FROM song_updates
    UNION ALL SELECT *, NULL FROM songs
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY song_id
        ORDER BY delivered_at DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC NULLS LAST,
                 year DESC NULLS LAST, duration DESC NULLS LAST) AS place
    FROM records WHERE song_id IS NOT NULL
),
originals AS (
    SELECT * FROM ranked WHERE delivered_at IS NULL
    QUALIFY place = min(place) OVER (PARTITION BY song_id)
)
SELECT w.* EXCLUDE (place),
       CASE WHEN o.song_id IS NULL THEN 'inserted'
            WHEN w.title IS DISTINCT FROM o.title OR w.artist_id IS DISTINCT FROM o.artist_id
              OR w.year IS DISTINCT FROM o.year OR w.duration IS DISTINCT FROM o.duration THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ranked w LEFT JOIN originals o ON w.song_id = o.song_id
WHERE w.place = 1
