WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT listener, sessionid, artist FROM plays
          WHERE listener IS NOT NULL AND sessionid IS NOT NULL AND artist IS NOT NULL)
),
neighbours AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM members a JOIN members b USING (listener, sessionid)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist))::INT AS rank,
       other_artist, shared_sessions, similarity
FROM neighbours
QUALIFY rank <= 10
