SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) FILTER (NOT is_late) AS plays,
       coalesce(sum(length::DOUBLE) FILTER (NOT is_late AND isfinite(length) AND length > 0), 0) AS seconds,
       count(*) FILTER (is_late) AS late_plays
FROM (SELECT *, file_date - start_time::DATE > 3 AS is_late FROM plays WHERE start_time IS NOT NULL)
GROUP BY ALL
