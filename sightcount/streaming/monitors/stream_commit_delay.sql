SELECT group_id, topic, partition_id, arrived_at::DATE AS arrival_date, count(*) AS confirmed,
    avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (
    SELECT group_id, topic, partition_id, msg_offset, arrived_at,
        min(epoch_us(committed_at) - epoch_us(arrived_at)) / 1e6 AS delay
    FROM positions JOIN commits USING (topic, partition_id)
    WHERE saved_offset > msg_offset
        AND committed_at BETWEEN arrived_at AND arrived_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
GROUP BY ALL
