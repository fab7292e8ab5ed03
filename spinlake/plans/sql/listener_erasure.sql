WITH closed AS (SELECT DISTINCT listener FROM log_events WHERE page = 'Close Account')
SELECT *, rows_before - rows_removed AS rows_after FROM (
    SELECT 'users' AS table_name, count(*) AS rows_before, count(listener) AS rows_removed
    FROM users LEFT JOIN closed ON user_id = listener
    UNION ALL
    SELECT 'songplays', count(*), count(listener) FROM facts LEFT JOIN closed ON user_id = listener
)
