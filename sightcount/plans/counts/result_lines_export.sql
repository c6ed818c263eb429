SELECT (msg_offset - log_start) // 500 AS batch_no,
    '--------------did' || raw_key || ':' || count(*) AS line
FROM message_sightings JOIN held USING (topic, partition_id)
WHERE org_text IS NOT NULL
GROUP BY batch_no, raw_key
