-- Without songplay_id, whose values differ between runs.
SELECT start_time, userId AS user_id, level, song_id, nullif(artist_id, '') AS artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM json_plays JOIN json_songs ON song = title
