SELECT grouping(month_start, level, gender)::INT AS rolled_up, month_start, level, gender,
       count(*) AS plays, count(DISTINCT listener) AS listeners,
       coalesce(sum(length::DOUBLE) FILTER (isfinite(length) AND length > 0), 0) AS seconds
FROM (SELECT *, date_trunc('month', start_time)::DATE AS month_start FROM plays)
GROUP BY CUBE (month_start, level, gender)
HAVING count(*) > 0
