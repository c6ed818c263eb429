SELECT capture_date, device_id,
    CASE WHEN capture_date < DATE '2024-11-23' THEN 'summary' ELSE 'detail' END AS tier,
    count(DISTINCT entity_id) AS entities, count(*) AS num,
    CASE WHEN tier = 'detail' THEN entities ELSE 0 END AS detail_rows
FROM archive_sightings
WHERE capture_date IS NOT NULL
GROUP BY capture_date, device_id
