SELECT group_id, topic, partition_id, s.commit_id, s.saved_offset, count(*) AS commits,
    count(*) FILTER (c.saved_offset IS NULL) AS invalid_commits
FROM saved s JOIN commits c USING (group_id, topic, partition_id)
GROUP BY ALL
