SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
       location, useragent AS user_agent
FROM unmatched
JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_updates) ON song = title
