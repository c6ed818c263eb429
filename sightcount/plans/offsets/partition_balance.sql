SELECT topic, partition_id, sum(n)::BIGINT AS messages, sum(size)::BIGINT AS payload_bytes,
    sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS load_ratio, count(msg_key) AS senders,
    first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    max(if(msg_key IS NULL, 0, n)) AS top_key_messages
FROM (
    SELECT topic, partition_id, msg_key, count(*) AS n, sum(coalesce(strlen(payload), 0)) AS size
    FROM capture_messages
    GROUP BY ALL
)
GROUP BY topic, partition_id
