SELECT group_id, topic, partition_id,
    floor(epoch(committed_at) / 3600)::BIGINT * 3600 AS hour_start,
    count(*) AS commits, max(behind) AS max_lag, avg(behind) AS mean_lag,
    arg_max(behind, commit_id) AS last_lag
FROM (
    SELECT commit_id, group_id, topic, partition_id, committed_at,
        greatest(max(msg_offset + 1 - saved_offset), 0) AS behind
    FROM commits JOIN positions USING (topic, partition_id)
    WHERE saved_offset IS NOT NULL AND arrived_at <= committed_at
    GROUP BY commit_id, group_id, topic, partition_id, committed_at
)
GROUP BY ALL
