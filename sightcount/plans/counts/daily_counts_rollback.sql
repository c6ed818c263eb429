SELECT capture_date, device_id, entity_id, count(*) AS old_num,
    nullif(count(*) FILTER (msg_offset < restored), 0) AS new_num
FROM message_sightings
LEFT JOIN (
    SELECT topic, partition_id, arg_max(saved_offset, commit_id) AS restored
    FROM commits
    WHERE group_id = 'day_counter' AND saved_offset IS NOT NULL
        AND committed_at < TIMESTAMP '2025-01-01'
    GROUP BY ALL
) USING (topic, partition_id)
WHERE capture_date IS NOT NULL
GROUP BY ALL
