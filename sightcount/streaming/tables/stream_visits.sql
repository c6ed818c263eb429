WITH marked AS (
    SELECT entity_id, device_id, capture_time,
        capture_time - lag(capture_time)
            OVER (PARTITION BY entity_id, device_id ORDER BY capture_time) > 300 AS opens
    FROM message_sightings
    WHERE capture_date IS NOT NULL AND entity_id NOT IN ('null', '')
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens)
            OVER (PARTITION BY entity_id, device_id ORDER BY capture_time) AS visit
    FROM marked
)
SELECT entity_id, device_id, min(capture_time) AS first_time, max(capture_time) AS last_time,
    count(*) AS num
FROM numbered
GROUP BY entity_id, device_id, visit
