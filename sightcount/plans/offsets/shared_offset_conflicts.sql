SELECT topic, partition_id, victim_group, count(*) AS overwrites,
    count(*) FILTER (shift > 0) AS skips, count(*) FILTER (shift < 0) AS replays,
    greatest(max(shift), 0)::BIGINT AS max_skip, greatest(max(-shift), 0)::BIGINT AS max_replay
FROM (
    SELECT *, lag(group_id) OVER entry AS victim_group,
        saved_offset::HUGEINT - lag(saved_offset) OVER entry AS shift
    FROM commits
    WHERE saved_offset IS NOT NULL AND group_id IN ('raw_counter', 'day_counter')
    WINDOW entry AS (PARTITION BY topic, partition_id ORDER BY commit_id)
)
WHERE victim_group <> group_id
GROUP BY topic, partition_id, victim_group
