SELECT entity_id, device_id, min(capture_time) AS first_time, max(capture_time) AS last_time,
    count(*) AS num, count(DISTINCT capture_date) AS active_days
FROM message_sightings
WHERE capture_date IS NOT NULL
GROUP BY ALL
