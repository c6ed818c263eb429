WITH sent AS (
    SELECT DISTINCT topic, partition_id, msg_offset, device_id, arrival, seconds
    FROM messages
    WHERE status = 'readable'
),
silences AS (
    SELECT device_id, arrival AS silent_from,
        coalesce(lead(arrival) OVER device, (SELECT max(arrival) FROM messages)) AS silent_until,
        lead(arrival) OVER device IS NULL AS ongoing
    FROM sent
    WINDOW device AS (PARTITION BY device_id ORDER BY arrival)
)
SELECT s.*, count(m.arrival) AS caught_up
FROM silences s
LEFT JOIN sent m ON m.device_id = s.device_id AND m.arrival >= silent_until
    AND m.seconds > silent_from AND m.seconds < silent_until
WHERE silent_until - silent_from > 21600
GROUP BY ALL
