-- Without the file counts, which depend on the number of tasks.
SELECT year, count(*) AS row_count, count(DISTINCT coalesce(artist_id, '')) AS artist_folders
FROM songs
GROUP BY ALL
