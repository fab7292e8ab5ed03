SELECT start_time::DATE AS event_date, page, count(*) AS records,
       count(DISTINCT nullif(userId, '')) AS users
FROM json_events
GROUP BY ALL
