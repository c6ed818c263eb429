SELECT DISTINCT topic, partition_id, msg_offset, device_id, org_text, capture_time, capture_date,
    coalesce(len(faces), 0)::INT AS faces, ids AS entity_ids
FROM messages
WHERE capture_date IS NOT NULL
