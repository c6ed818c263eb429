SELECT topic, partition_id, hour_start, sum(n)::BIGINT AS messages,
    (sum(n) FILTER (bad))::BIGINT AS rejected,
    first(status ORDER BY n DESC, status) FILTER (bad) AS top_reason
FROM (
    SELECT topic, partition_id, floor(arrival / 3600)::BIGINT * 3600 AS hour_start, status,
        status NOT IN ('blank', 'readable') AS bad, count(*) AS n
    FROM messages
    GROUP BY ALL
)
GROUP BY topic, partition_id, hour_start
HAVING rejected >= 2 AND rejected * 20 >= messages
