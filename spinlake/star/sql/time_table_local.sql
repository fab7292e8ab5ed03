SELECT DISTINCT start_time, wall::VARCHAR AS local_time, hour(wall)::INT AS hour,
       day(wall)::INT AS day, weekofyear(wall)::INT AS week, month(wall)::INT AS month,
       year(wall)::INT AS year, (dayofweek(wall) + 1)::INT AS weekday
FROM (SELECT start_time, timezone('America/New_York', timezone('UTC', start_time)) AS wall FROM plays)
WHERE start_time IS NOT NULL
