SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS messages,
    sum(if(status = 'readable' AND seconds IS NOT NULL, len(ids), 0))::BIGINT AS sightings
FROM messages
GROUP BY ALL
