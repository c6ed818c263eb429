SELECT DISTINCT topic, partition_id, msg_offset, coalesce(device_id, msg_key) AS device_id,
    CASE time_source WHEN 'payload' THEN seconds WHEN 'millis' THEN seconds // 1000 ELSE arrival
    END AS capture_time,
    time_source, len(ids) AS sightings
FROM (
    SELECT *,
        CASE
            WHEN seconds BETWEEN 946684800 AND 4102444799 THEN 'payload'
            WHEN seconds // 1000 BETWEEN 946684800 AND 4102444799 THEN 'millis'
            ELSE 'arrival'
        END AS time_source
    FROM messages
    WHERE doc IS NOT NULL AND faces_ok AND coalesce(device_id, msg_key) IS NOT NULL
) m
WHERE m.device_id IS NULL OR time_source <> 'payload'
