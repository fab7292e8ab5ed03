WITH visits AS (
    SELECT DISTINCT listener, date_trunc('week', start_time)::DATE AS week
    FROM listener_plays WHERE start_time >= TIMESTAMP '2000-01-01'
),
members AS (
    SELECT listener, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM visits GROUP BY listener
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM visits JOIN members USING (listener)
GROUP BY 1, 2, 4
