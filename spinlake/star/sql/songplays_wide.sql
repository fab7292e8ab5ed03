SELECT start_time, hour(start_time)::INT AS hour, (dayofweek(start_time) + 1)::INT AS weekday,
       userid AS user_id, gender, level, sessionid AS session_id, song_id, title,
       year AS release_year, duration, artist_id, artist_name
FROM pairs LEFT JOIN artist_names USING (artist_id)
