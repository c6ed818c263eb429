SELECT from_device, device_id AS to_device, count(*) AS moves,
    count(DISTINCT entity_id) AS entities, avg(duration) AS mean_seconds
FROM (
    SELECT entity_id, device_id, lag(device_id) OVER trail AS from_device,
        capture_time - lag(capture_time) OVER trail AS duration
    FROM archive_sightings
    WHERE capture_date IS NOT NULL AND device_id <> '' AND entity_id NOT IN ('null', '')
    WINDOW trail AS (PARTITION BY entity_id ORDER BY capture_time, device_id)
)
WHERE from_device <> device_id AND duration <= 1800
GROUP BY ALL
