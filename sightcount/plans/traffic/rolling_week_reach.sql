SELECT device_id, d.capture_date,
    count(DISTINCT entity_id) FILTER (s.capture_date = d.capture_date) AS day_entities,
    count(DISTINCT entity_id) AS week_entities, count(*) AS week_sightings
FROM (SELECT DISTINCT device_id, capture_date FROM archive_sightings) d
JOIN archive_sightings s USING (device_id)
WHERE d.capture_date - s.capture_date BETWEEN 0 AND 6
GROUP BY device_id, d.capture_date
