-- The relations that the other statements build on. Times are UTC.
WITH log_events AS (
    SELECT * EXCLUDE (epoch_second),
           CASE WHEN epoch_second BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(CAST(epoch_second AS BIGINT) * 1000000) END AS start_time,
           nullif(userid, '') AS listener
    FROM (SELECT *, trunc(epoch_seconds) AS epoch_second
          FROM (SELECT *, try_cast(regexp_extract(ts, '^[-+.eE\d\s]+$') AS DOUBLE) / 1000 AS epoch_seconds
                FROM log_data))
),
plays AS (SELECT * FROM log_events WHERE page = 'NextSong'),
listener_plays AS (SELECT * FROM plays WHERE listener IS NOT NULL AND start_time IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_data),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_data
),
artist_names AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_data GROUP BY ALL),
users AS (
    SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM plays
),
play_calendar AS (
    SELECT ts, song, start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
           year(start_time)::INT AS year, (dayofweek(start_time) + 1)::INT AS weekday
    FROM plays
),
pairs AS (SELECT * FROM plays JOIN songs ON song = title),
facts AS (
    SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
           location, useragent AS user_agent
    FROM pairs
),
unmatched AS (SELECT * FROM plays ANTI JOIN songs ON song = title),
json_lines AS (
    SELECT split_part(file_path, '/', 1) AS dataset, file_path, raw_line,
           regexp_full_match(file_path, '(song_data/([^/]+/){3}|log_data/)[^/]*') AS in_default_layout,
           CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM (SELECT * FROM song_lines UNION ALL SELECT * FROM log_lines)
    WHERE regexp_full_match(file_path, '(song|log)_data/.*\.json')
      AND regexp_matches(raw_line, '[^ \t\r]')
),
-- `->` keeps the quotes of JSON text, so quoted numbers fail the casts.
song_records AS (
    SELECT doc ->> 'artist_id' AS artist_id,
           try_cast((doc -> 'artist_latitude')::VARCHAR AS FLOAT) AS artist_latitude,
           doc ->> 'artist_location' AS artist_location,
           try_cast((doc -> 'artist_longitude')::VARCHAR AS FLOAT) AS artist_longitude,
           doc ->> 'artist_name' AS artist_name,
           try_cast((doc -> 'duration')::VARCHAR AS FLOAT) AS duration,
           try_cast(regexp_extract(json_extract(doc, 'num_songs'), '^-?\d+$') AS INT) AS num_songs,
           doc ->> 'song_id' AS song_id,
           doc ->> 'title' AS title,
           try_cast(regexp_extract(json_extract(doc, 'year'), '^-?\d+$') AS INT) AS year
    FROM json_lines WHERE dataset = 'song_data' AND in_default_layout
),
log_records AS (
    SELECT doc ->> 'artist' AS artist,
           doc ->> 'auth' AS auth,
           doc ->> 'firstName' AS firstName,
           doc ->> 'gender' AS gender,
           try_cast(regexp_extract(json_extract(doc, 'itemInSession'), '^-?\d+$') AS INT) AS itemInSession,
           doc ->> 'lastName' AS lastName,
           try_cast((doc -> 'length')::VARCHAR AS FLOAT) AS length,
           doc ->> 'level' AS level,
           doc ->> 'location' AS location,
           doc ->> 'method' AS method,
           doc ->> 'page' AS page,
           try_cast((doc -> 'registration')::VARCHAR AS FLOAT) AS registration,
           try_cast(regexp_extract(json_extract(doc, 'sessionId'), '^-?\d+$') AS INT) AS sessionId,
           doc ->> 'song' AS song,
           try_cast(regexp_extract(json_extract(doc, 'status'), '^-?\d+$') AS INT) AS status,
           doc ->> 'ts' AS ts,
           doc ->> 'userAgent' AS userAgent,
           doc ->> 'userId' AS userId
    FROM json_lines WHERE dataset = 'log_data' AND in_default_layout
),
json_events AS (
    SELECT * EXCLUDE (epoch_second),
           CASE WHEN epoch_second BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(CAST(epoch_second AS BIGINT) * 1000000) END AS start_time
    FROM (SELECT *, trunc(try_cast(ts AS DOUBLE) / 1000) AS epoch_second FROM log_records)
),
json_plays AS (SELECT * FROM json_events WHERE page = 'NextSong'),
json_songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
json_artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_records
)
