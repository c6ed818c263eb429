SELECT capture_date, device_id, entity_id, count(*) AS num,
    CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated' ELSE 'inserted'
    END AS outcome
FROM (
    SELECT capture_date, device_id, entity_id, true AS archived FROM archive_sightings
    UNION ALL
    SELECT capture_date, device_id, entity_id, false FROM message_sightings
)
WHERE capture_date IS NOT NULL
GROUP BY capture_date, device_id, entity_id
