WITH hours AS (
    SELECT topic, partition_id, floor(epoch(arrived_at) / 3600)::BIGINT * 3600 AS hour_start,
        min(msg_offset) AS lowest
    FROM capture_messages
    GROUP BY ALL
)
SELECT topic, partition_id, wanted.hour_start, min(later.lowest) AS from_offset
FROM hours wanted JOIN hours later USING (topic, partition_id)
WHERE later.hour_start >= wanted.hour_start
GROUP BY ALL
