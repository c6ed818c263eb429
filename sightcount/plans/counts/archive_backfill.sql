SELECT capture_date, device_id, entity_id, count(*) AS num
FROM archive_sightings
WHERE capture_date IS NOT NULL
GROUP BY ALL
