SELECT topic, partition_id, batch_no, log_start + 500 * batch_no AS from_offset,
    least(log_start + 500 * batch_no + 500, log_end) AS until_offset, count(*) AS messages,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM (
    SELECT *, (msg_offset - log_start) // 500 AS batch_no
    FROM positions JOIN held USING (topic, partition_id)
)
GROUP BY ALL
