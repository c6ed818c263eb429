SELECT topic, partition_id, msg_offset, face_no, (generate_subscripts(vids, 1) - 1)::INT AS id_no,
    unnest(vids) AS entity_id, device_id, event_time
FROM (
    SELECT *, (generate_subscripts(id_lists, 1) - 1)::INT AS face_no, unnest(id_lists) AS vids
    FROM messages
    WHERE status = 'readable'
)
