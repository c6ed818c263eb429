WITH zones AS (
    SELECT device_id, time_zone FROM device_registry
    WHERE time_zone LIKE '%/%' AND time_zone IN (SELECT name FROM pg_timezone_names())
),
clocked AS (
    SELECT device_id, entity_id, coalesce(time_zone, 'UTC') AS zone_name,
        timezone(zone_name, to_timestamp(capture_time)) AS clock
    FROM (SELECT * FROM archive_sightings WHERE capture_date IS NOT NULL)
    LEFT JOIN zones USING (device_id)
)
SELECT device_id, clock::DATE AS local_date, zone_name AS time_zone, count(*) AS sightings,
    count(DISTINCT entity_id) AS entities,
    first(hour(clock) ORDER BY in_hour DESC, clock)::INT AS peak_hour
FROM (
    SELECT *, count(*) OVER (PARTITION BY device_id, date_trunc('hour', clock)) AS in_hour
    FROM clocked
)
GROUP BY ALL
