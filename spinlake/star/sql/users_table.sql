SELECT * REPLACE (nullif(last_name, '') AS last_name) FROM users
