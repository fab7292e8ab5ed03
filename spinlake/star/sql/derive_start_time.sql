SELECT * EXCLUDE (listener, epoch_seconds)
         RENAME (firstname AS first_name, iteminsession AS item_in_session, lastname AS last_name,
                 sessionid AS session_id, useragent AS user_agent, userid AS user_id)
FROM plays
