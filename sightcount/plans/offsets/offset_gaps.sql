SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS from_offset, msg_offset AS until_offset,
    until_offset - from_offset AS missing,
    floor(epoch(lag(arrived_at) OVER log))::BIGINT AS before_time,
    floor(epoch(arrived_at))::BIGINT AS after_time
FROM positions
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
