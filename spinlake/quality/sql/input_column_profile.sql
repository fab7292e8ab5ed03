WITH cells AS (
    SELECT 'log_data' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM log_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
fields AS (
    SELECT 'log_data' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE log_data)
    UNION ALL SELECT 'song_data', column_name, column_type = 'VARCHAR' FROM (DESCRIBE song_data)
),
counts AS (
    SELECT table_name, column_name, if(NOT is_text AND value = '-0.0', '0.0', value) AS value,
           count(*) AS n
    FROM cells JOIN fields USING (table_name, column_name) GROUP BY 1, 2, 3
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls, count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (value = ''), 0)::BIGINT END AS empties,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM fields LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
