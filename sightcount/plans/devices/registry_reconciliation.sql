WITH devices AS (
    SELECT device_id, org_id, coalesce(n, 0) AS messages, r.device_id IS NOT NULL AS registered,
        translate(
            trim(device_id, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS spelling
    FROM (SELECT device_id, count(*) AS n FROM messages WHERE status = 'readable' GROUP BY ALL)
    FULL JOIN device_registry r USING (device_id)
)
SELECT device_id,
    CASE WHEN NOT registered THEN 'unregistered' WHEN messages = 0 THEN 'silent' ELSE 'active'
    END AS status,
    messages, org_id,
    if(registered, NULL, min(device_id) FILTER (registered) OVER (PARTITION BY spelling))
        AS likely_device_id
FROM devices
