SELECT group_id, topic, partition_id, saved_offset AS old_offset,
    coalesce(log_end, saved_offset) AS new_offset,
    CASE WHEN log_end IS NULL THEN 'kept' WHEN commit_id IS NULL THEN 'inserted' ELSE 'updated'
    END AS outcome
FROM saved FULL JOIN (SELECT 'raw_counter' AS group_id, * FROM held)
    USING (group_id, topic, partition_id)
