WITH counted AS (
    SELECT * FROM messages WHERE status = 'readable' AND org_text IS NOT NULL AND faces IS NOT NULL
)
SELECT topic, partition_id, msg_offset, NULL::INT AS face_no, 'ERROR' AS level,
    'json error format! json : ' || payload AS line
FROM messages WHERE status = 'malformed'
UNION ALL
SELECT topic, partition_id, msg_offset, NULL, 'INFO', 'face count : ' || len(faces) FROM counted
UNION ALL
SELECT topic, partition_id, msg_offset, face_no::INT, 'INFO', '无vids' || face
FROM (
    SELECT topic, partition_id, msg_offset, generate_subscripts(faces, 1) - 1 AS face_no,
        unnest(faces) AS face, unnest(vids_json) AS vids
    FROM counted
)
WHERE json_type(face) = 'OBJECT' AND coalesce(json_type(vids), 'NULL') = 'NULL'
