WITH moments AS (
    SELECT listener AS user_id, start_time, max(level) AS level FROM log_events
    WHERE listener IS NOT NULL AND start_time IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY ALL
),
changes AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY start_time)
)
SELECT user_id, (row_number() OVER history)::INT AS version, level, start_time AS valid_from,
       lead(start_time) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY start_time)
