SELECT device_id, week_start,
    (row_number() OVER (PARTITION BY device_id, week_start ORDER BY num DESC, entity_id))::INT
        AS place,
    entity_id, num, num / sum(num) OVER (PARTITION BY device_id, week_start) AS share
FROM (
    SELECT device_id, date_trunc('week', capture_date)::DATE AS week_start, entity_id,
        count(*) AS num
    FROM archive_sightings
    WHERE capture_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
