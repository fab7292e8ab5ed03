WITH placed AS (
    SELECT n, (1 + 100 * (row_number() OVER (ORDER BY n DESC) - 1) // count(*) OVER ())::INT AS percentile
    FROM (SELECT count(*) AS n FROM plays WHERE song IS NOT NULL GROUP BY song)
)
SELECT *, sum(plays) OVER (ORDER BY percentile) / sum(plays) OVER () AS cumulative_share
FROM (SELECT percentile, count(*) AS titles, sum(n)::BIGINT AS plays, min(n) AS min_plays
      FROM placed GROUP BY ALL)
