SELECT DISTINCT topic, partition_id, msg_offset,
    CASE
        WHEN status <> 'malformed' AND org_text IS NULL THEN 'null_header'
        WHEN status <> 'readable' THEN status
    END AS raw_reason,
    CASE
        WHEN status <> 'readable' THEN status
        WHEN seconds IS NULL AND faces IS NOT NULL THEN 'bad_time'
    END AS day_reason,
    payload
FROM messages
WHERE status <> 'blank' AND coalesce(raw_reason, day_reason) IS NOT NULL
