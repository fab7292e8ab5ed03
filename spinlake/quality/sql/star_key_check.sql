WITH listed AS (
    SELECT 'songs' AS name, song_id AS key FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'users', user_id FROM users
),
used AS (
    SELECT 'songs' AS name, song_id AS key FROM facts
    UNION ALL SELECT 'artists', artist_id FROM facts
    UNION ALL SELECT 'users', user_id FROM facts
),
repeated AS (SELECT name, key FROM listed GROUP BY ALL HAVING count(*) > 1),
unused AS (SELECT DISTINCT * FROM listed ANTI JOIN used USING (name, key)),
orphans AS (SELECT * FROM used ANTI JOIN listed USING (name, key)),
joined AS (SELECT * FROM used JOIN listed USING (name, key))
SELECT dimension,
       (SELECT count(*) FROM listed WHERE name = dimension) AS dimension_rows,
       (SELECT count(*) FROM listed WHERE name = dimension AND key IS NULL) AS null_keys,
       (SELECT count(key) FROM repeated WHERE name = dimension) AS repeated_keys,
       (SELECT count(key) FROM unused WHERE name = dimension) AS unused_keys,
       (SELECT count(*) FROM used WHERE name = dimension AND key IS NULL) AS null_facts,
       (SELECT count(key) FROM orphans WHERE name = dimension) AS orphan_facts,
       (SELECT count(*) FROM joined WHERE name = dimension) AS joined_rows
FROM (VALUES ('songs'), ('artists'), ('users')) AS dimensions (dimension)
