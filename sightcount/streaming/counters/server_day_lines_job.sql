-- Right for times from 1992 on, and for those around the epoch.
SELECT concat('--------------did', entity_id, E'\t', device_id, E'\t',
        printf('%02d%02d', month(local_date), day(local_date))) AS label,
    count(*) AS num
FROM (
    SELECT *, DATE '1970-01-01' + floor((seconds + 8 * 3600) / 86400)::INT AS local_date
    FROM message_sightings WHERE seconds IS NOT NULL
)
GROUP BY ALL
