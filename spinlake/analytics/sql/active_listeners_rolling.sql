WITH visits AS (
    SELECT DISTINCT listener, start_time::DATE AS visit,
           min(start_time::DATE) OVER (PARTITION BY listener) AS first_visit
    FROM listener_plays
)
SELECT play_date, count(*) FILTER (visit = play_date) AS daily,
       count(DISTINCT listener) FILTER (visit > play_date - 7) AS weekly,
       count(DISTINCT listener) AS monthly,
       count(*) FILTER (first_visit = play_date) AS new_listeners, daily / monthly AS stickiness
FROM (SELECT DISTINCT visit AS play_date FROM visits)
JOIN visits ON visit BETWEEN play_date - 27 AND play_date
GROUP BY play_date
