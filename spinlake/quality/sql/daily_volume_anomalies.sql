WITH dates AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS play_date
    FROM log_data
),
daily AS (
    SELECT play_date, count(start_time) AS plays
    FROM dates LEFT JOIN plays ON start_time::DATE = play_date GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN (median(plays) OVER week)::BIGINT END AS baseline
    FROM daily
    WINDOW week AS (ORDER BY play_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN plays < baseline / 2 THEN 'low' WHEN plays > baseline * 2 THEN 'high'
               WHEN baseline IS NOT NULL THEN 'normal' END AS verdict
FROM compared
