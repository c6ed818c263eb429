WITH line AS (
    SELECT topic, msg_key,
        row_number() OVER (PARTITION BY topic ORDER BY sha256(msg_key) NULLS FIRST) - 1 AS place,
        count(*) OVER (PARTITION BY topic) AS total,
        count(DISTINCT partition_id) OVER (PARTITION BY topic) AS parts
    FROM capture_messages
)
SELECT topic, msg_key, place * parts // total AS partition_no, count(*) AS messages
FROM line
GROUP BY ALL
