WITH used AS (SELECT * FROM plays WHERE userid <> '' AND location <> '' AND song <> '')
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, song))::INT AS rank,
       song, listeners, plays, listeners / audience AS reach
FROM (SELECT location, song, count(DISTINCT userid) AS listeners, count(*) AS plays FROM used GROUP BY ALL)
JOIN (SELECT location, count(DISTINCT userid) AS audience FROM used GROUP BY ALL) USING (location)
QUALIFY rank <= 5
