SELECT DISTINCT try_cast(userid AS INT) AS user_id, firstname AS first_name, lastname AS last_name,
       gender, level
FROM log_data
WHERE regexp_full_match(userid, '[0-9]+') AND try_cast(userid AS INT) IS NOT NULL
