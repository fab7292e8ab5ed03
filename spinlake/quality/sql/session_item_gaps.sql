SELECT user_id, session_id, (item + 1)::INT AS first_missing, (next_item - 1)::INT AS last_missing,
       next_item - item - 1 AS missing
FROM (SELECT listener AS user_id, sessionid AS session_id, iteminsession::BIGINT AS item,
             lead(iteminsession) OVER (PARTITION BY listener, sessionid ORDER BY iteminsession) AS next_item
      FROM log_events
      WHERE listener IS NOT NULL AND sessionid IS NOT NULL AND iteminsession IS NOT NULL)
WHERE next_item > item + 1
