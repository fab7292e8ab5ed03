-- Without songplay_key, which is a digest of these columns.
SELECT *, row_number() OVER (PARTITION BY start_time, user_id, level, song_id, artist_id,
                                          session_id, location, user_agent) AS occurrence
FROM facts
