SELECT file_date, start_time::DATE AS play_date, count(*) AS songplays, count(*) AS distinct_ids
FROM pairs
GROUP BY ALL
