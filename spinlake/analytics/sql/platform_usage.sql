SELECT coalesce(nullif(trim(regexp_extract(useragent, '^[^(]*\(([^;)]*)[;)]', 1), ' '), ''),
                'unknown') AS platform,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT listener) AS listeners, count(*) FILTER (status >= 400) AS errors,
       errors / nullif(count(status), 0) AS error_rate
FROM log_events
GROUP BY 1
