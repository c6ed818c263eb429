SELECT floor(arrival / 10)::BIGINT * 10 AS batch_start, entity_id, device_id, month_day,
    count(*) AS num
FROM message_sightings
WHERE seconds IS NOT NULL
GROUP BY ALL
