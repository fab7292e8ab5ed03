WITH spans AS (
    SELECT start_time, start_time + to_seconds(ceil(length)::BIGINT) AS end_time
    FROM plays WHERE start_time IS NOT NULL AND length > 0 AND length <= 86400
),
moments AS (
    SELECT moment, count(*) FILTER (step = 1) AS starts, sum(sum(step)) OVER (ORDER BY moment) AS playing
    FROM (SELECT start_time AS moment, 1 AS step FROM spans UNION ALL SELECT end_time, -1 FROM spans)
    GROUP BY moment
)
SELECT moment::DATE AS play_date, sum(starts)::BIGINT AS plays, max(playing)::BIGINT AS peak,
       first(moment ORDER BY playing DESC, moment) AS peak_time
FROM moments WHERE starts > 0
GROUP BY ALL
