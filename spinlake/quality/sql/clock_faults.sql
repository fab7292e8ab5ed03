WITH units(unit, rate) AS (VALUES ('milliseconds', 1e3), ('seconds', 1e0), ('microseconds', 1e6)),
repaired AS (
    SELECT useragent, page, make_timestamp(trunc(ticks / rate)::BIGINT * 1000000) AS start_time,
           CASE WHEN coalesce(ts, '') = '' THEN 'missing' WHEN ticks IS NULL THEN 'unreadable'
                ELSE coalesce(unit, 'implausible') END AS clock
    FROM (SELECT *, try_cast(ts AS DOUBLE) AS ticks FROM log_data)
    LEFT JOIN units ON ticks / rate >= epoch(file_date - 90) AND ticks / rate < epoch(file_date + 2)
)
SELECT coalesce(nullif(trim(regexp_extract(useragent, '^[^(]*\(([^;)]*)[;)]', 1), ' '), ''), 'unknown') AS platform,
       clock, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       min(start_time) AS first_time, max(start_time) AS last_time
FROM repaired
GROUP BY ALL
