SELECT entity_id, device_id, org_text, month_day, count(*) AS num
FROM message_sightings
WHERE seconds IS NOT NULL AND org_text IS NOT NULL
GROUP BY ALL
