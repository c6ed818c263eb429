SELECT *, messages / sum(messages) OVER (PARTITION BY device_id) AS share
FROM (
    SELECT device_id, len(faces)::INT AS faces, count(*) AS messages,
        sum(len(ids))::BIGINT AS sightings
    FROM messages m
    WHERE status = 'readable' AND m.faces IS NOT NULL
    GROUP BY ALL
)
