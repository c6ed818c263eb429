SELECT entity_id, device_id, capture_date, count(*) AS num
FROM message_sightings
WHERE capture_date IS NOT NULL
GROUP BY ALL
