WITH free_play AS (
    SELECT listener, min(start_time) AS reached FROM listener_plays WHERE level = 'free' GROUP BY 1
),
viewed AS (
    SELECT listener, min(start_time) AS reached FROM log_events JOIN free_play f USING (listener)
    WHERE page = 'Upgrade' AND start_time >= f.reached GROUP BY 1
),
submitted AS (
    SELECT listener, min(start_time) AS reached FROM log_events JOIN viewed v USING (listener)
    WHERE page = 'Submit Upgrade' AND start_time >= v.reached GROUP BY 1
),
paid_play AS (
    SELECT DISTINCT listener FROM listener_plays JOIN submitted USING (listener)
    WHERE level = 'paid' AND start_time >= reached
)
SELECT *, listeners / nullif(lag(listeners) OVER (ORDER BY step), 0) AS conversion
FROM (SELECT 1 AS step, 'free_play' AS stage, count(*) AS listeners FROM free_play
      UNION ALL SELECT 2, 'viewed', count(*) FROM viewed
      UNION ALL SELECT 3, 'submitted', count(*) FROM submitted
      UNION ALL SELECT 4, 'paid_play', count(*) FROM paid_play)
