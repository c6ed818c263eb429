SELECT coalesce(org_id, '') AS org_id, (capture_time // 900 - back) * 900 AS window_start,
    count(*) AS messages, sum(len(ids))::BIGINT AS sightings
FROM (SELECT device_id, capture_time, ids, unnest([0, 1, 2, 3]) AS back FROM messages)
LEFT JOIN device_registry USING (device_id)
WHERE capture_time IS NOT NULL
GROUP BY ALL
