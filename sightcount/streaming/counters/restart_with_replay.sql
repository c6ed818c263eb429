SELECT device_id,
    count(*) FILTER (msg_offset - log_start < 1000) AS before_stop,
    count(*) FILTER (msg_offset - log_start >= 500) AS after_restart,
    count(*) FILTER (msg_offset - log_start BETWEEN 500 AND 999) AS replayed
FROM message_sightings JOIN held USING (topic, partition_id)
WHERE org_text IS NOT NULL
GROUP BY device_id
