SELECT s.group_id, s.topic, s.partition_id, saved_offset, log_end,
    if(log_end IS NULL, NULL, greatest(log_end - saved_offset, 0)) AS offset_lag,
    count(msg_offset) AS unread_messages,
    ((SELECT epoch_us(max(arrived_at)) FROM positions) - epoch_us(min(arrived_at))) // 1000000
        AS oldest_unread_age
FROM saved s
LEFT JOIN held USING (topic, partition_id)
LEFT JOIN positions p
    ON p.topic = s.topic AND p.partition_id = s.partition_id AND msg_offset >= saved_offset
WHERE saved_offset IS NOT NULL
GROUP BY s.group_id, s.topic, s.partition_id, saved_offset, log_end
