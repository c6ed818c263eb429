SELECT topic, partition_id, msg_offset, status,
    if(status = 'readable', device_id, NULL) AS device_id,
    if(status = 'readable', event_time, NULL) AS event_time,
    if(status = 'readable', org_text, NULL) AS org_text,
    if(status = 'readable', len(faces), NULL)::INT AS faces
FROM messages
