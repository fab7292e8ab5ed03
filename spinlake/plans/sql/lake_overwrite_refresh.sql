SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*) AS row_count,
       min(start_time) AS first_time, max(start_time) AS last_time
FROM (SELECT DISTINCT start_time FROM plays WHERE file_date >= DATE '2021-01-01')
GROUP BY ALL
