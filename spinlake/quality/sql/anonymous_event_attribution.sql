SELECT file_date, sessionid AS session_id, iteminsession AS item_in_session,
       start_time AS event_time, page, song, candidates,
       CASE WHEN candidates = 1 THEN candidate END AS user_id
FROM (
    SELECT anonymous.*, count(DISTINCT known.listener) AS candidates, min(known.listener) AS candidate
    FROM (SELECT *, row_number() OVER () AS number FROM log_events WHERE listener IS NULL) AS anonymous
    LEFT JOIN (SELECT * FROM log_events WHERE listener IS NOT NULL) AS known
      ON known.sessionid = anonymous.sessionid
     AND epoch(known.start_time) >= epoch(anonymous.start_time) - 1800
     AND epoch(known.start_time) <= epoch(anonymous.start_time) + 1800
    GROUP BY ALL
)
