SELECT group_id, topic, partition_id, msg_offset, payload
FROM positions JOIN saved USING (topic, partition_id)
WHERE msg_offset::HUGEINT - saved_offset BETWEEN 0 AND 499
