SELECT user_id, upgraded_at, count(start_time) AS plays,
       first(song ORDER BY start_time DESC, song) FILTER (song IS NOT NULL) AS last_song
FROM (SELECT DISTINCT listener AS user_id, start_time AS upgraded_at FROM log_events
      WHERE page = 'Submit Upgrade' AND listener IS NOT NULL AND start_time IS NOT NULL)
LEFT JOIN listener_plays
       ON listener = user_id AND start_time BETWEEN upgraded_at - INTERVAL 1800 SECOND AND upgraded_at
GROUP BY ALL
