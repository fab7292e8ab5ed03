SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
       location, useragent AS user_agent
FROM (SELECT *, row_number() OVER () AS play FROM plays)
LEFT JOIN song_data
       ON song = title AND artist = artist_name AND song_id IS NOT NULL
      AND isfinite(length) AND isfinite(duration) AND abs(duration::DOUBLE - length) <= 2
QUALIFY row_number() OVER (
    PARTITION BY play ORDER BY abs(duration::DOUBLE - length), song_id, artist_id NULLS LAST) = 1
