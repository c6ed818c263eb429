SELECT group_id, topic, partition_id, log_start, log_end, saved_offset,
    CASE
        WHEN topic_commits IS NULL THEN 'first_run'
        WHEN commit_id IS NULL THEN 'new_partition'
        WHEN saved_offset IS NULL THEN 'invalid'
        WHEN saved_offset < log_start THEN 'expired'
        WHEN saved_offset > log_end THEN 'ahead'
        ELSE 'resume'
    END AS status,
    if(status = 'resume', saved_offset, log_start) AS start_offset
FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM commits)) AS group_id FROM held)
LEFT JOIN saved USING (group_id, topic, partition_id)
LEFT JOIN (SELECT group_id, topic, count(*) AS topic_commits FROM commits GROUP BY ALL)
    USING (group_id, topic)
