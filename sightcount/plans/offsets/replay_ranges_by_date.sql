SELECT r.*, count(*) AS scanned_messages
FROM (
    SELECT capture_date, topic, partition_id, min(msg_offset) AS from_offset,
        max(msg_offset) + 1 AS until_offset, count(DISTINCT msg_offset) AS wanted_messages
    FROM messages
    WHERE capture_date IS NOT NULL
    GROUP BY ALL
) r
JOIN positions USING (topic, partition_id)
WHERE msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY ALL
