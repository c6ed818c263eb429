SELECT DISTINCT topic, partition_id, msg_offset, face_no, device_id,
    CASE
        WHEN json_type(face) = 'NULL' THEN 'null_face'
        WHEN coalesce(json_type(vids), 'NULL') = 'NULL' THEN 'no_vids'
        ELSE 'not_array'
    END AS reason
FROM (
    SELECT *, (generate_subscripts(faces, 1) - 1)::INT AS face_no, unnest(faces) AS face,
        unnest(vids_json) AS vids
    FROM messages
    WHERE status = 'readable'
)
WHERE json_type(vids) IS DISTINCT FROM 'ARRAY'
