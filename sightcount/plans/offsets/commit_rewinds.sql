WITH rewinds AS (
    SELECT commit_id, group_id, topic, partition_id, saved_offset AS from_offset,
        lag(saved_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_id)
            AS until_offset
    FROM commits
    WHERE saved_offset IS NOT NULL
    QUALIFY from_offset < until_offset
)
SELECT r.*, count(msg_offset) AS replayed_messages,
    sum(if(status = 'readable', len(ids), 0))::BIGINT AS replayed_sightings
FROM rewinds r
LEFT JOIN (SELECT DISTINCT topic, partition_id, msg_offset, status, ids FROM messages) m
    ON m.topic = r.topic AND m.partition_id = r.partition_id
    AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY ALL
