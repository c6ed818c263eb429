WITH fields AS (
    SELECT *, unnest(list_distinct(field_names)) AS field_name
    FROM (
        SELECT *, count(*) OVER (PARTITION BY topic) AS objects FROM messages WHERE doc IS NOT NULL
    )
)
SELECT topic, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS messages, min(arrival_date) AS first_date, max(arrival_date) AS last_date,
    count(*) / max(objects) AS share
FROM (SELECT *, json_type(field_values[list_position(field_names, field_name)]) AS kind FROM fields)
GROUP BY ALL
