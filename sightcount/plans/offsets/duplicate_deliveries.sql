SELECT topic, partition_id, arrived_at::DATE AS arrival_date, count(*) AS deliveries,
    count(*) - count(DISTINCT msg_offset) AS redelivered,
    count(DISTINCT msg_offset) FILTER (is_resent) AS resent,
    count(DISTINCT msg_offset) FILTER (NOT is_resent) AS originals
FROM (
    SELECT *, payload IS NOT NULL AND rank()
        OVER (PARTITION BY topic, payload ORDER BY arrived_at, partition_id, msg_offset) > 1
        AS is_resent
    FROM capture_messages
)
GROUP BY ALL
