WITH declared AS (
    SELECT dataset, column_name AS field,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'float'
           END AS declared_type
    FROM (SELECT 'song_data' AS dataset, * FROM (DESCRIBE SELECT * FROM song_records)
          UNION ALL SELECT 'log_data', * FROM (DESCRIBE SELECT * FROM log_records))
),
objects AS (SELECT dataset, doc FROM json_lines WHERE in_default_layout AND doc IS NOT NULL),
cells AS (
    SELECT dataset, doc, unnest(list_distinct(json_keys(doc) || expected)) AS field
    FROM objects JOIN (SELECT dataset, list(field) AS expected FROM declared GROUP BY ALL) USING (dataset)
)
SELECT dataset, field, declared_type,
       CASE coalesce(json_type(doc, '/' || field), 'NONE')
            WHEN 'NONE' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'text'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS kind,
       count(*) AS records
FROM cells LEFT JOIN declared USING (dataset, field)
GROUP BY ALL
