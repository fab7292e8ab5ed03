SELECT day(start_time)::INT AS day, weekofyear(start_time)::INT AS week,
       (dayofweek(start_time) + 1)::INT AS weekday, count(*) AS songplays,
       count(DISTINCT listener) AS listeners, count(DISTINCT song_id) AS songs
FROM pairs
WHERE year(start_time) = 2021 AND month(start_time) = 1
GROUP BY ALL
