WITH favourites AS (
    SELECT listener, artist AS top_artist FROM listener_plays WHERE artist IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY listener ORDER BY count(*) DESC, artist) = 1
),
dates AS (
    SELECT listener, play_date - (row_number() OVER (PARTITION BY listener ORDER BY play_date))::INT AS streak
    FROM (SELECT DISTINCT listener, start_time::DATE AS play_date FROM listener_plays)
),
streaks AS (
    SELECT listener, sum(n)::INT AS active_days, max(n)::INT AS longest_streak
    FROM (SELECT listener, count(*) AS n FROM dates GROUP BY listener, streak) GROUP BY ALL
)
SELECT listener AS user_id, count(*) AS plays, count(DISTINCT song) AS songs,
       count(DISTINCT artist) AS artists,
       coalesce(sum(length::DOUBLE) FILTER (isfinite(length) AND length > 0), 0) AS seconds,
       top_artist, min(start_time) AS first_play, max(start_time) AS last_play,
       active_days, longest_streak
FROM listener_plays JOIN streaks USING (listener) LEFT JOIN favourites USING (listener)
GROUP BY ALL
