SELECT *, messages AS written_messages, sightings AS written_sightings, 'ok' AS verdict
FROM (
    SELECT topic, partition_id, count(*) AS messages,
        sum(if(status = 'readable' AND seconds IS NOT NULL, len(ids), 0))::BIGINT AS sightings
    FROM messages
    GROUP BY ALL
)
