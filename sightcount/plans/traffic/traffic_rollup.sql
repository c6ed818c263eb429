SELECT CASE grouping(owner, device) WHEN 0 THEN 'device' WHEN 1 THEN 'org' ELSE 'all' END AS grain,
    coalesce(owner, '*') AS org_id, coalesce(device, '*') AS device_id,
    coalesce(period, '*') AS capture_month, count(*) AS sightings,
    count(DISTINCT entity_id) AS entities
FROM (
    SELECT coalesce(org_id, '') AS owner, device_id AS device,
        strftime(capture_date, '%Y-%m') AS period, entity_id
    FROM archive_sightings LEFT JOIN device_registry USING (device_id)
    WHERE capture_date IS NOT NULL
)
GROUP BY ROLLUP (owner, device), ROLLUP (period)
HAVING count(*) > 0
