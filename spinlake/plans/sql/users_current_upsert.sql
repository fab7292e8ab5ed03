SELECT listener AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       min(start_time) OVER (PARTITION BY listener) AS first_seen, start_time AS last_seen
FROM log_events
WHERE listener IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listener
    ORDER BY start_time DESC, iteminsession DESC NULLS LAST, level DESC NULLS LAST,
             lastname DESC NULLS LAST, firstname DESC NULLS LAST, gender DESC NULLS LAST) = 1
