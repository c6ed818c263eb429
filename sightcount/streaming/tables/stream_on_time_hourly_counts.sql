SELECT device_id, hour_start,
    count(*) FILTER (NOT late) AS messages, sum(if(late, 0, len(ids)))::BIGINT AS sightings,
    count(*) FILTER (late) AS late_messages, sum(if(late, len(ids), 0))::BIGINT AS late_sightings
FROM (
    SELECT *, capture_time // 3600 * 3600 AS hour_start, arrival >= hour_start + 4200 AS late
    FROM messages
    WHERE capture_date IS NOT NULL
)
GROUP BY ALL
