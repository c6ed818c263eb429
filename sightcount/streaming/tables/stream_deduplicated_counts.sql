SELECT device_id, capture_date, count(*) AS captures, sum(len(ids))::BIGINT AS sightings
FROM (SELECT DISTINCT payload, device_id, capture_date, ids FROM messages)
WHERE capture_date IS NOT NULL
GROUP BY ALL
